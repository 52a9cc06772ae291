"""Text statistics as SQL expressions. Spark prunes any that a query does not use."""

from pyspark.sql import DataFrame

# Three doubling steps combine word hashes into 8-gram hashes.
_DOUBLINGS, _WINDOW = (1, 2, 4), 8
_START_MASK = 2**31 - 1
_WORD_PATTERN = r"r'[^\x20\x09-\x0D]+'"


def with_text_counts(df: DataFrame) -> DataFrame:
    r"""Replace the `text` column with the counts below. Null is treated as an empty string.

    n_words           runs of characters other than ASCII whitespace
    word_chars        code points in words
    n_distinct_words  distinct words, case-sensitive
    n_symbols         characters in `#*$%&|<>`
    n_capitals        uppercase letters
    n_digits          digits
    n_stops           periods, commas, colons and semicolons
    n_exclamations    exclamation and question marks
    n_lines           lines, split on `\n`, that contain a word
    n_dup_lines       those lines that duplicate an earlier line
    n_repeat_words    words covered by a repeated 8-gram, including its first occurrence
    """
    text_sql = "coalesce(text, '')"
    split_df = df.selectExpr(
        "* EXCEPT (text)",
        f"{text_sql} AS text",
        f"regexp_extract_all({text_sql}, {_WORD_PATTERN}, 0) AS words",
        rf"filter(split({text_sql}, '\n'), line -> line RLIKE {_WORD_PATTERN}) AS lines",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "char_length(array_join(words, ''))",
        "n_distinct_words": "size(array_distinct(words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_digits": "regexp_count(text, '[0-9]')",
        "n_stops": "regexp_count(text, '[.,:;]')",
        "n_exclamations": "regexp_count(text, '[!?]')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _let(
            "w", "words", f"if(size(w) <= {_WINDOW}, 0, {_count_repeated_words()})"
        ),
    }
    columns = (
        f"CAST({expr} AS BIGINT) AS {name}" for name, expr in count_exprs.items()
    )
    return split_df.selectExpr("* EXCEPT (text, words, lines)", *columns)


def _count_repeated_words() -> str:
    """Build SQL that finds duplicate n-grams of `w` by sorting, and counts the words they cover."""
    window = f"struct(concat_ws(' ', slice(w, i + 1, {_WINDOW})) AS text, i AS start)"
    duplicates = _filter_duplicates(
        f"transform({_candidate_window_starts()}, i -> {window})", "{}.text"
    )
    newly_covered = (
        f"transform(r, (start, i) -> least({_WINDOW}, start - get(r, i - 1)))"
    )
    total = f"aggregate({newly_covered}, 0, (total, n) -> total + n)"
    return _let("r", f"sort_array({duplicates}.start)", total)


def _candidate_window_starts() -> str:
    """Build SQL for the start positions of the n-grams of `w` that have a duplicate hash.

    Only these candidates need to be materialized as strings.
    """
    hashes = "transform(w, word -> xxhash64(word))"
    for step in _DOUBLINGS:
        halves = (f"slice(g, {start}, size(g) - {step})" for start in (1, 1 + step))
        combined = f"zip_with({', '.join(halves)}, (a, b) -> a ^ shiftleft(b, {step}))"
        hashes = _let("g", hashes, combined)
    indexed_hashes = f"transform(h, (hash, i) -> hash & ~{_START_MASK}L | i)"
    duplicates = _filter_duplicates(indexed_hashes, f"({{}} | {_START_MASK})")
    starts = f"transform({duplicates}, entry -> INT(entry & {_START_MASK}))"
    return _let(
        "h", hashes, f"if(size(array_distinct(h)) = size(h), array(), {starts})"
    )


def _filter_duplicates(array_sql: str, key_template: str) -> str:
    """Build SQL that sorts an array and keeps the elements whose key equals an adjacent one's.

    `{}` in `key_template` is the placeholder for the element.
    """
    key, prev_key, next_key = map(
        key_template.format, ("x", "get(s, i - 1)", "get(s, i + 1)")
    )
    duplicates = f"filter(s, (x, i) -> {key} = {prev_key} OR {key} = {next_key})"
    return _let("s", f"sort_array({array_sql})", duplicates)


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`. Inlined in a lambda, it would be recomputed per element."""
    return f"transform(array({value}), {name} -> {body})[0]"
