"""Dropping boilerplate lines: a fixed-depth tree of line templates.

A line's place in the tree is given by its number of tokens, then by its leading
tokens, where a token with a digit is a variable field. Lines in one place share
a template if the rest agrees too, but for a field of one or two tokens, such as
a name, after the leading tokens or at the end.

A template recurs if two documents have it that are no copies of each other.
Documents are compared by marks, a few hashes of word pairs per line, so texts
are read once and only joined with the lines to drop. Everything here is
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import require, stored

LEADING_TOKENS = 4
#: Word pairs by which a line is compared.
MARKS = 8


def masked(line: Column) -> Column:
    """The line with a variable field for each token that has a digit."""
    return F.when(line.rlike(r"\d"), F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*", "<*>")).otherwise(line)


def fields(line: Column) -> Column:
    """Number of variable fields in a masked line."""
    without = F.octet_length(F.replace(line, F.lit("<*>"), F.lit("")))
    return F.when(F.contains(line, F.lit("<*>")), (F.octet_length(line) - without) / 3).otherwise(0)


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """``function`` of a value that is computed once, however often the function uses it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def templates(line: Column, count: Column) -> Column:
    """Hashes of a masked line of ``count`` tokens, one per way of having the template of another line.

    Up to six tokens must agree as a whole. Of a longer line one token, and from
    fourteen on two, may differ, either after the leading ones or at the end.
    Lines without letters and rows of numbers have no template.
    """

    free = F.when(count < 14, 1).otherwise(2)
    start = F.call_function("substring_index", line, F.lit(" "), count - free)
    end = F.call_function("substring_index", line, F.lit(" "), LEADING_TOKENS + free - count)
    around = F.concat_ws(" ", F.substring_index(line, " ", LEADING_TOKENS), end)
    any_of = F.array(F.xxhash64(count, F.lit("start"), start), F.xxhash64(count, F.lit("around"), around))
    found = F.when(count < 7, F.array(F.xxhash64(count, line))).otherwise(any_of)
    worded = (2 * (count - fields(line)) >= count) & line.rlike(r"\p{L}")
    return F.when(worded, found).otherwise(F.array().cast("array<bigint>"))


def marks(words: Column, template: Column) -> Column:
    """Up to ``MARKS`` of a masked line's word pairs: the pair's hash above that of the line's template."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    of_line = F.coalesce(template, F.xxhash64(words)).bitwiseAND(F.lit(0xFFFFFFFF))
    least = F.slice(F.sort_array(pairs), 1, MARKS)
    return _bound(of_line, lambda own: F.transform(least, lambda pair: F.shiftleft(pair, 32).bitwiseOR(own)))


def described(line: Column) -> Column:
    """A struct with the templates and the marks of a line."""

    def parts(of: Column) -> Column:
        return _bound(
            templates(of["line"], F.size(of["words"])),
            lambda found: F.struct(found.alias("templates"), marks(of["words"], F.get(found, F.lit(0))).alias("marks")),
        )

    return _bound(masked(line), lambda m: _bound(F.struct(m.alias("line"), F.split(m, " ").alias("words")), parts))


def differ(first: Column, second: Column) -> Column:
    """Whether two texts, given by their marks, are no copies of each other.

    Lines of templates that both hold say nothing. Of the rest of the first text, an edited
    or shortened copy has at least a quarter of its word pairs in the rest of
    the second.
    """

    def pairs(lines: Column) -> Column:
        return F.array_distinct(F.transform(lines, lambda mark: F.shiftrightunsigned(mark, 32)))

    own = F.struct(pairs(F.array_except(first, second)).alias("a"), pairs(F.array_except(second, first)).alias("b"))
    return _bound(own, lambda of: 4 * F.size(F.array_intersect(of["a"], of["b"])) < F.size(of["a"]))


def differing_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those ``pairs`` of texts (content, longest: hashes) that are no copies of each other."""
    pairs = pairs.select("content", "longest").distinct()
    wanted = pairs.select("content").union(pairs.select(F.col("longest").alias("content"))).distinct()
    known = texts.select("content", "marks").join(wanted, "content", "left_semi").groupBy("content").agg(F.first("marks").alias("marks"))
    longest = known.select(F.col("content").alias("longest"), F.col("marks").alias("others"))
    both = pairs.join(known, "content").join(longest, "longest")
    return stored(both.where(differ(F.col("marks"), F.col("others"))).select("content", "longest"), "differing-texts")


def recurring_templates(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Templates found in at least two texts that are otherwise different.

    ``lines`` has content (a text's hash), size (its length) and template;
    ``texts`` has content and marks. The longest text with a template is compared
    with one other, which settles most templates, and where those two are copies,
    with all others. Copies, however many, thus count as one document: their
    lines are no boilerplate, and removing them is left to document deduplication.
    """
    longest = F.max(F.struct("size", "content"))["content"].alias("longest")
    shared = lines.groupBy("template").agg(F.min("content").alias("least"), F.max("content").alias("most"), longest).where("least < most")
    other = F.when(F.col("least") == F.col("longest"), F.col("most")).otherwise(F.col("least"))
    shared = stored(shared.select("template", other.alias("content"), "longest"), "shared-templates")
    pair = ["content", "longest"]
    settled = shared.join(differing_pairs(shared, texts), pair).select("template")
    open_ones = shared.join(settled, "template", "left_anti").withColumnRenamed("content", "compared")
    places = lines.join(open_ones, "template").where("content != longest and content != compared")
    places = stored(places.select("template", *pair).distinct(), "shared-lines")
    return settled.union(places.join(differing_pairs(places, texts), pair).select("template").distinct())


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """Drop lines whose template recurs across documents.

    Takes ``doc_id`` and ``text`` and returns every row with all its columns,
    ``text`` without its recurring lines, and ``dropped_lines``, their number. A
    text left without lines becomes empty; null texts stay null. Lines without
    letters are never dropped. Rows that repeat a doc_id, or have none, are
    documents of their own; rows with equal texts count as one.
    """
    require(docs, "doc_id", "text")
    each = F.transform(F.split("text", "\n"), described)
    texts = docs.where("text is not null").select(
        F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("content"), F.octet_length("text").alias("size"), each.alias("lines")
    )
    texts = stored(texts.select("doc", "content", "size", "lines.templates", F.flatten("lines.marks").alias("marks")), "line-templates")
    lines = texts.select("content", "size", F.posexplode("templates").alias("place", "each")).select(
        "content", "size", "place", F.explode("each").alias("template")
    )
    recurring = recurring_templates(lines, texts)
    dropped = lines.join(recurring, "template").groupBy("content").agg(F.collect_set("place").alias("places"))
    # one row per document, so that a text with very many copies is not joined in one task
    dropped = texts.select("doc", "content").distinct().join(dropped, "content")

    rows = docs.select(F.struct(*(c for c in docs.columns if c != "dropped_lines")).alias("row"))
    keyed = rows.withColumn("doc", F.xxhash64("row.doc_id")).withColumn("content", F.xxhash64("row.text"))
    joined = keyed.join(dropped, ["doc", "content"], "left")
    kept = F.filter(F.split("row.text", "\n"), lambda line, place: ~F.array_contains("places", place))
    text = F.when(F.col("places").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return joined.select(*columns, F.coalesce(F.size("places"), F.lit(0)).alias("dropped_lines"))
