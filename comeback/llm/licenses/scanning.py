"""The licence of every file: its own notice, or else the nearest licence file above it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from comeback.llm.inputs import repartition_if_small
from comeback.llm.licenses import matching
from comeback.llm.licenses.templates import TEMPLATES
from comeback.llm.staging import materialize
from comeback.operators.joins import broadcast_if_small, lookup_join

# Lower-case fragments of legal wording. They set a header off from code that has key terms too.
LICENSE_KEYWORDS = (
    "copyright",
    "licen",
    "permission",
    "public domain",
    "redistribut",
    "released under",
    "rights",
    "warrant",
)
# Such lines belong to one header if no more than this many lines lie from one to the next.
MAX_LINE_GAP = 4

_LICENSE_FILE_PATTERN = (
    r"r'(?i)^((un)?licen[cs]e|copying)(-[\w.-]+|\.(md|rst|txt|lesser))?$'"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """For each row of `doc_id`, `path` and `text`: its `license`, and where that comes from.

    Compared with the templates are every run of up to four lines and each longer header, wherever
    in the text, and the whole text. Exact bounds spare those that cannot reach `min_cosine`. Of the
    passages that reach it, the one that shares the most with its template decides: a BSD header
    outweighs the "All rights reserved" above it. One shared word alone, like the German "Mit.",
    states a licence only with an acronym ("MIT") or legal wording, or in a licence file, one named
    like LICENSE or COPYING. A file without a match inherits from the nearest directory at or above
    it with a recognised licence file.

    `origin` is `own`, `inherited` or null; `license_path` names the deciding file and `cosine` its
    best match with that licence. Ties go to the later licence name, then path. Null and empty texts
    can only inherit, and a null path cannot. Long texts are searched whole. Rows with equal id and
    path, null or not, are one file and each get its answer. An empty table stays empty, and other
    columns are ignored.
    """
    located = files.selectExpr(
        "struct(doc_id, path) AS file",
        "filter(split(path, '/'), name -> name NOT IN ('', '.')) AS names",
        "text",
    ).selectExpr(
        "file",
        "slice(names, 1, greatest(size(names) - 1, 0)) AS directory",
        f"coalesce(try_element_at(names, -1) RLIKE {_LICENSE_FILE_PATTERN}, FALSE) AS is_license_file",
        "text",
    )
    weights = matching.compute_template_weights(
        repartition_if_small(files.select("text")), templates
    )
    passages = _extract_passages(
        repartition_if_small(located), matching.select_key_terms(weights, min_cosine)
    )
    passages = materialize(
        passages.filter(matching.build_cosine_prefilter(weights, min_cosine))
    )
    distinct = passages.select("passage", "text").dropDuplicates(["passage"])
    matches = matching.match_templates(distinct, weights)
    good = broadcast_if_small(materialize(matches.filter(f"cosine >= {min_cosine}D")))
    is_marked = rf"is_license_file OR {_has_license_keyword('text')} OR text RLIKE r'\p{{Lu}}{{2}}'"
    marked = passages.selectExpr("* EXCEPT (text)", f"{is_marked} AS is_marked")
    own = materialize(
        lookup_join(marked, good, ["passage"], "inner")
        .filter("n_shared > 1 OR is_marked")
        .groupBy("file", "directory", "is_license_file", "license")
        .agg(F.max("overlap").alias("overlap"), F.max("cosine").alias("cosine"))
        .groupBy("file", "directory", "is_license_file")
        .agg(expr("max(struct(overlap, cosine, license, file.path AS path)) AS own"))
    )
    places = located.select("file", "directory")
    inherited = materialize(
        _resolve_inherited_licenses(places.select("directory").distinct(), own)
    )
    with_own = lookup_join(
        places, broadcast_if_small(own.select("file", "own")), ["file"]
    )
    return lookup_join(
        with_own, broadcast_if_small(inherited), ["directory"]
    ).selectExpr(
        "file.*",
        "coalesce(own, inherited).license AS license",
        "nvl2(own, 'own', nvl2(inherited, 'inherited', NULL)) AS origin",
        "coalesce(own, inherited).path AS license_path",
        "coalesce(own, inherited).cosine AS cosine",
    )


def _extract_passages(files: DataFrame, terms: Sequence[str]) -> DataFrame:
    """A row for each passage that may state a licence, with its `text` and its digest `passage`."""
    reach = MAX_LINE_GAP - 1
    short_runs = (
        f"transform(keyed, n -> {_join_lines(f'n - {before}', f'n + {after}')})"
        for before in range(MAX_LINE_GAP)
        for after in range(MAX_LINE_GAP - before)
    )
    # A header's sentences may run on beyond its marked lines, so both ends are tried.
    headers = (
        *(_extract_headers("legal", 0, after) for after in (0, reach)),
        *(
            _extract_headers("keyed", before, after)
            for before in (0, reach)
            for after in (0, reach)
        ),
    )
    kinds = (*short_runs, *headers, "array(array_join(lines, ' '))")
    kept = ("file", "directory", "is_license_file")
    # Coming from generators, these arrays are computed once, not again inside each lambda.
    return (
        files.selectExpr(*kept, r"explode(array(split(text, '\n'))) AS lines")
        .selectExpr(
            "*",
            f"explode(array({_matching_line_numbers(matching.contains_any_term('line', terms))})) AS keyed",
        )
        .filter("size(keyed) > 0")
        .selectExpr(
            "*",
            f"explode(array({_matching_line_numbers(_has_license_keyword('line'))})) AS legal",
        )
        .selectExpr(
            *kept, f"explode(array_distinct(concat({', '.join(kinds)}))) AS text"
        )
        .selectExpr("*", "unhex(sha2(text, 256)) AS passage")
    )


def _has_license_keyword(text: str) -> str:
    return f"lower({text}) RLIKE '{'|'.join(LICENSE_KEYWORDS)}'"


def _matching_line_numbers(condition: str) -> str:
    """The numbers of the `lines` that meet a condition on `line`."""
    return f"array_compact(transform(lines, (line, i) -> if({condition}, i + 1, NULL)))"


def _extract_headers(marks: str, before: int, after: int) -> str:
    """The texts of the groups of marked lines that lie close together, with some lines around."""
    firsts = f"filter({marks}, (n, i) -> coalesce(n - get({marks}, i - 1) > {MAX_LINE_GAP}, TRUE))"
    lasts = f"filter({marks}, (n, i) -> coalesce(get({marks}, i + 1) - n > {MAX_LINE_GAP}, TRUE))"
    return f"zip_with({firsts}, {lasts}, (a, b) -> {_join_lines(f'a - {before}', f'b + {after}')})"


def _join_lines(first: str, last: str) -> str:
    start = f"greatest({first}, 1)"
    return f"array_join(slice(lines, {start}, {last} - {start} + 1), ' ')"


def _resolve_inherited_licenses(directories: DataFrame, own: DataFrame) -> DataFrame:
    """Join each directory's ancestors with the licensed directories, and keep the deepest."""
    licensed = own.filter("is_license_file").groupBy(col("directory").alias("ancestor"))
    ancestors = directories.filter("directory IS NOT NULL").selectExpr(
        "directory",
        "explode(transform(sequence(0, size(directory)), n -> slice(directory, 1, n))) AS ancestor",
    )
    return (
        lookup_join(
            ancestors, licensed.agg(F.max("own").alias("stated")), ["ancestor"], "inner"
        )
        .groupBy("directory")
        .agg(expr("max_by(stated, size(ancestor)) AS inherited"))
    )
