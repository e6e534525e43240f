"""Line dedup: later occurrences of three consecutive lines, or of a long passage, are removed from all texts.

A *line* here is a sentence or a line of the text, whichever ends first; lines without words don't
count. Words are separated by white space; in scripts written without it, each character is a word.

Two kinds of windows are hashed (64 bits, white space left out):

* overlapping windows of three lines; a text of one or two lines is one window;
* passages of ``PASSAGE`` words, wherever they begin in a line. They begin at the word with the least
  hash among each ``REACH`` consecutive words. That depends on these words alone, so two texts that
  share ``PASSAGE + REACH - 1`` (50) words have a window in common, and passages follow each other
  without a gap.

Of all places of a window, the first one, by document id, then by position, stays; the words of all
others are removed, where overlapping windows merge.

Null and empty texts have no lines. Rows that repeat both id and text count as one document, so a
repeat alone removes nothing from them; null ids come last.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.columns import row_key

# A line also ends after a full stop, exclamation or question mark with a blank, or after their full-width forms.
LINE_ENDS = (". ", "! ", "? ")
WIDE_LINE_ENDS = ("。", "！", "？")
# White space within lines, apart from the blank.
RARE_SPACE = "\t\r\f\v"
# Thai, Lao, Myanmar, Khmer, Japanese and Chinese characters with their punctuation.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3001-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF00-\uFF9F\x{20000}-\x{3FFFF}"
# The first range rules out most characters at once.
UNSPACED = rf"[\u0E00-\x{{3FFFF}}&&[{_UNSPACED}]]"
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"

PASSAGE = 26
REACH = 25


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def _has_rare_space(text: Column) -> Column:
    return reduce(lambda a, b: a | b, [F.contains(text, F.lit(space)) for space in RARE_SPACE])


def _words(lines: Column, text: Column) -> Column:
    """The words of each line of a text; where only blanks separate words, by the quicker split."""
    blanks_only = (_is_ascii(text) | ~F.rlike(text, F.lit(UNSPACED))) & ~_has_rare_space(text)
    return F.when(blanks_only, F.transform(lines, lambda x: F.array_remove(F.split(x, " "), ""))).otherwise(
        F.transform(lines, lambda x: F.regexp_extract_all(x, F.lit(WORD), F.lit(0)))
    )


def text_lines(text: Column) -> Column:
    """The lines of a text that hold words, without the white space around them."""

    def broken(text: Column, ends: tuple[str, ...]) -> Column:
        for end in ends:
            text = F.replace(text, F.lit(end), F.lit(f"{end}\n"))
        return text

    def trimmed(text: Column) -> Column:
        parts = F.split(text, "\n")
        return F.when(_has_rare_space(text), F.transform(parts, lambda x: F.btrim(x, F.lit(f" {RARE_SPACE}")))).otherwise(
            F.transform(parts, lambda x: F.btrim(x))
        )

    text = F.coalesce(text, F.lit(""))
    wide = F.when(_is_ascii(text), text).otherwise(broken(text, WIDE_LINE_ENDS))
    return F.array_remove(_with(broken(wide, LINE_ENDS), trimmed), "")


def _parts(text: Column) -> Column:
    """What windows are made from: a text's lines, their ``sizes`` in words, its words, each word's line and mark.

    A mark is the hash of a word and the next one, with the word's number in the lower half: the least of
    several marks also tells where it is.
    """
    line_of = lambda own: F.flatten(F.transform(own, lambda x, i: F.array_repeat(i, F.size(x))))
    marks = lambda words: F.transform(words, lambda x, j: F.shiftleft(F.hash(x, F.get(words, j + 1)).cast("long"), 32) + j)
    return _with(text_lines(text), lambda lines: _with(_words(lines, text), lambda own: _with(F.flatten(own), lambda words: F.struct(
        lines.alias("lines"), F.transform(own, lambda x: F.size(x)).alias("sizes"), words.alias("words"), line_of(own).alias("line_of"), marks(words).alias("marks"),
    ))))


def _places(docs: DataFrame, size: int) -> DataFrame:
    """All windows of all texts: ``span`` (first word's number in the upper half, the one after the last in the lower) and ``window`` (hash).

    Each word is a row for a moment, since Spark compiles expressions over rows, but not functions over array elements.
    """
    parts = docs.select("doc_id", row_key().alias("doc"), F.explode(F.array(_parts(F.col("text")))).alias("parts"))
    words = parts.select("doc_id", "doc", "parts.*").select("*", F.posexplode("marks").alias("at", "mark"))
    at = F.col("at")

    line = F.get("line_of", at)
    begins_line = ((at == 0) | (line != F.get("line_of", at - 1))) & ((line == 0) | (line + size <= F.size("lines")))
    n_words = reduce(lambda a, b: a + b, [F.coalesce(F.get("sizes", line + i), F.lit(0)) for i in range(size)])

    # The least of REACH marks from here on is another than one word earlier if the mark that left or the one that came is below the rest.
    last = F.get("marks", at + REACH - 1)
    new_least = last.isNotNull() & ((at == 0) | (F.least(F.get("marks", at - 1), last) < F.array_min(F.slice("marks", at + 1, REACH - 1))))
    least = F.when(new_least, F.array_min(F.slice("marks", at + 1, REACH)))
    begins = words.where(begins_line | new_least).withColumns({
        "line": F.when(begins_line, line), "end": at + n_words, "passage": least.bitwiseAND(F.lit(2**32 - 1)).cast("int"),
    })

    window = lambda begin, end, hashed: F.struct((F.shiftleft(begin.cast("long"), 32) + end).alias("span"), F.xxhash64(hashed).alias("window"))
    begin = F.col("passage")
    found = F.array(
        F.when(F.col("line").isNotNull(), window(at, F.col("end"), F.slice("lines", F.col("line") + 1, size))),
        F.when(begin + PASSAGE <= F.size("words"), window(begin, begin + PASSAGE, F.slice("words", begin + 1, PASSAGE))),
    )
    return begins.select("doc_id", "doc", F.inline(found)).where(F.col("window").isNotNull())


def repeated_windows(docs: DataFrame, size: int = 3) -> DataFrame:
    """All windows that repeat an earlier one: ``doc`` (key) and ``spans`` (word numbers ``at`` to before ``end``)."""
    # Places of rows that repeat id and text share a rank, so none of them comes after the other.
    order = Window.partitionBy("window").orderBy(F.col("doc_id").asc_nulls_last(), "doc", "span")
    later = _places(docs, size).withColumn("place", F.rank().over(order)).where("place > 1")
    span = lambda x: F.struct(F.shiftright(x, 32).cast("int").alias("at"), x.bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("end"))
    return later.groupBy("doc").agg(F.collect_set("span").alias("spans")).select("doc", F.transform("spans", span).alias("spans"))


def _without(text: Column, spans: Column) -> Column:
    """The text without the words of ``spans``, and how many lines it had, lost and has in part."""
    line_of = F.flatten(F.transform(_words(text_lines(text), text), lambda own, i: F.array_repeat(i, F.size(own))))
    gone = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["end"] - 1))))

    def cut(words: Column, line_of: Column, gone: Column) -> Column:
        lines = lambda places: F.array_distinct(F.transform(places, lambda j: F.get(line_of, j)))
        return _with(F.array_except(F.sequence(F.lit(0), F.size(words) - 1), gone), lambda kept: F.struct(
            F.array_join(F.transform(kept, lambda j: F.get(words, j)), "").alias("text"),
            F.size(F.array_except(lines(gone), lines(kept))).alias("n_removed"),
            F.size(F.array_intersect(lines(gone), lines(kept))).alias("n_shortened"),
        ))

    # The same words with their white space; the longer pattern is only needed where a character can be a word.
    spaced = F.when(_is_ascii(text) | ~F.rlike(text, F.lit(UNSPACED)), F.regexp_extract_all(text, F.lit(r"\s*\S+\s*"), F.lit(0))).otherwise(
        F.regexp_extract_all(text, F.lit(rf"\s*(?:{WORD})\s*"), F.lit(0))
    )
    return _with(spaced, lambda w: _with(line_of, lambda of: _with(gone, lambda g: cut(w, of, g))))


def drop_repeated_lines(docs: DataFrame, size: int = 3) -> DataFrame:
    """``docs`` with shortened texts and a struct column ``lines``: n_lines, n_removed and n_shortened.

    ``n_removed`` counts lines that are gone, ``n_shortened`` those that lost a part. A column named
    ``lines`` is replaced. Texts that lose nothing come back unchanged.
    """
    columns = [c for c in docs.columns if c != "lines"]
    whole = docs.select(F.struct(*columns).alias("row"), row_key().alias("doc"), F.size(text_lines(F.col("text"))).alias("n_lines"))
    joined = whole.join(repeated_windows(docs.select("doc_id", "text"), size), "doc", "left")
    # One array element, so that the cut is made once for all the columns that read it.
    cut = joined.select("row", "n_lines", F.explode(F.array(F.when(F.col("spans").isNotNull(), _without(F.col("row.text"), F.col("spans"))))).alias("cut"))
    count = lambda name: F.coalesce(F.col("cut")[name], F.lit(0)).cast("long").alias(name)
    text = F.when(F.col("cut").isNull(), F.col("row.text")).otherwise(F.col("cut.text"))
    return cut.select(
        *[F.col("row")[c].alias(c) if c != "text" else text.alias("text") for c in columns],
        F.struct(F.col("n_lines").cast("long").alias("n_lines"), count("n_removed"), count("n_shortened")).alias("lines"),
    )
