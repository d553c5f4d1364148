"""Surface counts of texts, as Spark SQL expressions on whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from .common import documents_of

BLANK = r"\x20\x09-\x0D"

#: Distinct words that lie in a three-word window found twice or more in the text. Windows are
#: compared by hash; only texts that do repeat one pay for sorting them.
REPEATED_WORDS = """
    CASE WHEN size(array_distinct(windows)) = size(windows) THEN 0 ELSE
    size(array_distinct(flatten(flatten(transform(
        array(sort_array(transform(windows, (w, i) -> struct(w, i)))),
        s -> transform(s, (x, j) -> CASE
            WHEN x.w = get(s, j - 1).w OR x.w = get(s, j + 1).w
            THEN array(x.i, x.i + 1, x.i + 2) ELSE array() END)))))) END"""


def text_stats(docs: DataFrame) -> DataFrame:
    """Counts of every document's text (a null text counts as empty), all long.

    ``n_words`` and ``word_chars``: words are runs without ASCII white space. ``n_symbols``:
    characters of ``#*$%&|<>``. ``n_upper``: letters A-Z. ``n_shouts``: exclamation marks.
    ``n_lines``: lines with a word, ``n_dup_lines``: those equal to an earlier one.
    ``n_repeat_words``: words in a three-word window that the text holds twice or more.
    """
    texts = documents_of(docs).selectExpr(
        "doc_id", "text", "char_length(text) AS n_chars",
        f"array_remove(split(text, '[{BLANK}]+'), '') AS words".replace("\\", "\\\\"),
        f"filter(split(text, '\\n'), x -> x RLIKE '[^{BLANK}]') AS lines".replace("\\x", "\\\\x"))
    counted = texts.selectExpr(
        "doc_id", "n_chars", "size(words) AS n_words", "size(lines) AS n_lines",
        r"char_length(translate(text, ' \t\n\u000b\f\r', '')) AS word_chars".replace(r"\f", r"\u000c"),
        "n_chars - char_length(translate(text, '#*$%&|<>', '')) AS n_symbols",
        "n_chars - char_length(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '')) AS n_upper",
        "n_chars - char_length(translate(text, '!', '')) AS n_shouts",
        "size(lines) - size(array_distinct(lines)) AS n_dup_lines",
        """CASE WHEN size(words) < 3 THEN array() ELSE transform(slice(words, 1, size(words) - 2),
           (w, i) -> xxhash64(w, get(words, i + 1), get(words, i + 2))) END AS windows""")
    names = ("n_words", "word_chars", "n_symbols", "n_upper", "n_shouts", "n_lines", "n_dup_lines")
    return counted.selectExpr("doc_id", *(f"CAST({n} AS long) AS {n}" for n in names),
                              f"CAST({REPEATED_WORDS} AS long) AS n_repeat_words")
