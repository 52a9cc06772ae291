"""Template texts for licence detection, keyed by SPDX identifier."""

from importlib.resources import files

# Common names for each licence.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "AGPL v3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "Apache 2.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC-BY-4.0": ("Creative Commons Attribution 4.0 International", "CC BY 4.0"),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("the CC0 1.0 Universal Public Domain Dedication",),
    "GPL-2.0": ("the GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "GPL v3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "LGPL v3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version {} of "
    "the License, or (at your option) any later version. This program is distributed in the hope "
    "that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code must "
    "retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)

# The standard header or grant paragraphs, for licences that have them.
NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", 3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License."
    ),
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its "
        "contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission."
    ),
    "GPL-2.0": _GNU_NOTICE.format("General", 2),
    "GPL-3.0": _GNU_NOTICE.format("General", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", 2.1),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", 3),
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY '
        "OF ANY KIND, EXPRESS OR IMPLIED."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "https://mozilla.org/MPL/2.0/."
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by "
        "any means."
    ),
}

_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS '
    "OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, "
    "EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED "
    "AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
    "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED "
    "OF THE POSSIBILITY OF SUCH DAMAGE."
)
_AFFERO_PREAMBLE = (
    "A secondary benefit of defending all users' freedom is that improvements made in alternate "
    "versions of the program, if they receive widespread use, become available for other "
    "developers to incorporate. Many developers of free software are heartened and encouraged by "
    "the resulting cooperation. However, in the case of software used on network servers, this "
    "result may fail to come about. The GNU General Public License permits making a modified "
    "version and letting the public access it on a server without ever releasing its source code "
    "to the public. The GNU Affero General Public License is designed specifically to ensure that, "
    "in such cases, the modified source code becomes available to the community. It requires the "
    "operator of a network server to provide the source code of the modified version running there "
    "to the users of that server. Therefore, public use of a modified version, on a publicly "
    "accessible server, gives the public access to the source code of the modified version. An "
    "older license, called the Affero General Public License and published by Affero, was designed "
    "to accomplish similar goals. This is a different license, not a version of the Affero GPL, "
    "but Affero has released a new version of the Affero GPL which permits relicensing under this "
    "license."
)
_AFFERO_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any "
    "other provision of this License, if you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network (if your "
    "version supports such interaction) an opportunity to receive the Corresponding Source of your "
    "version by providing access to the Corresponding Source from a network server at no charge, "
    "through some standard or customary means of facilitating copying of software. This "
    "Corresponding Source shall include the Corresponding Source for any work covered by version 3 "
    "of the GNU General Public License that is incorporated pursuant to the following paragraph."
)


def _load_full_texts() -> dict[str, str]:
    text_files = sorted(
        (files(__package__) / "texts").iterdir(), key=lambda file: file.name
    )
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8") for file in text_files
    }
    for spdx in ("BSD-2-Clause", "BSD-3-Clause"):
        texts[spdx] = f"{NOTICES[spdx]} {_BSD_DISCLAIMER}"
    # The AGPL shares nearly all its terms with the GPL and would otherwise be misclassified. This
    # template is not verbatim: it is the GPL with the AGPL's name, preamble and network clause.
    agpl_base = texts["GPL-3.0"].replace("GNU General", "GNU Affero General")
    opening = agpl_base[: agpl_base.index("To protect your rights")]
    terms = agpl_base[agpl_base.index("The precise terms and conditions") :]
    return texts | {
        "AGPL-3.0": "\n".join([opening, _AFFERO_PREAMBLE, terms, _AFFERO_CLAUSE])
    }


# Full texts of the licences whose notice is only a small part of their licence file.
FULL_TEXTS = _load_full_texts()

# (licence, template text) pairs. Callers can add more licences in the same format.
TEMPLATES = (
    *NOTICES.items(),
    *FULL_TEXTS.items(),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
    *(
        (spdx, f"{verb} under {name}")
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for verb in ("Licensed", "Released", "This work is licensed")
    ),
)
