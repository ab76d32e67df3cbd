"""Table-level lineage of logged SQL statements, by pattern matching.

This is deliberately narrower than a SQL grammar.  Comments and quoted
literals are blanked first.  Names right after FROM or JOIN are inputs, names
after INSERT INTO or INSERT OVERWRITE TABLE are outputs, and names defined by
WITH are not inputs.  Statements whose shape the patterns cannot read
reliably (back-quoted names, comma-separated FROM lists, FROM inside a
function call such as extract(day FROM ts)) are reported as 'unsupported'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import written

# Comments ('--' to end of line, '/* */') and single-quoted literals, matched
# left to right so a quote inside a comment (or the reverse) is handled.
_BLANKS = r"(?s)--[^\n]*|/\*.*?(\*/|$)|'[^']*('|$)"
_NAME = r"([a-z_0-9][a-z_0-9.]*)"
_INPUT = r"\b(?:from|join)\s+" + _NAME
_OUTPUT = r"\binsert\s+(?:into\s+(?:table\s+)?|overwrite\s+table\s+)" + _NAME
_CTE = r"(?:\bwith\s+(?:recursive\s+)?|,\s*)([a-z_0-9]+)(?:\s*\([^()]*\)\s*|\s+)as\s*\("
# A comma in a FROM clause; its end is the next clause or a parenthesis.
_CLAUSES = "where|group|order|having|limit|union|intersect|except|select|lateral|cluster|sort|distribute|window|insert"
_COMMA_FROM = rf"\bfrom\b(?:(?!\b(?:{_CLAUSES})\b)[^,()])*+,"
_INNERMOST = r"\([^()]*\)"
_FUNC_FROM = r"\((?!\s*(?:select|with|from)\b)[^()]*\bfrom\b[^()]*\)"


def clean_sql(sql: Column) -> Column:
    """Lower-cased statement with comments and literals replaced by a space."""
    return F.regexp_replace(F.lower(sql), _BLANKS, " ")


def _depth(clean: Column) -> Column:
    """How deep the parentheses of a statement are nested."""
    def step(at: Column, mark: Column) -> Column:
        now = F.when(mark == "(", at["now"] + 1).otherwise(F.greatest(at["now"] - 1, F.lit(0)))
        return F.struct(now.alias("now"), F.greatest(at["most"], now).alias("most"))

    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))
    return F.aggregate(F.regexp_extract_all(clean, F.lit("([()])"), 1), start, step, lambda at: at["most"])


def is_unsupported(clean: Column) -> Column:
    """Parentheses are taken away from the inside, so each level is plain text when it is tested."""
    def step(at: Column, _: Column) -> Column:
        text = at["text"]
        return F.struct(F.regexp_replace(text, _INNERMOST, " q ").alias("text"),
                        (at["found"] | text.rlike(_COMMA_FROM) | text.rlike(_FUNC_FROM)).alias("found"))

    start = F.struct(clean.alias("text"), clean.contains("`").alias("found"))
    levels = F.array_repeat(F.lit(0), _depth(clean))
    return F.aggregate(levels, start, step, lambda at: at["found"] | at["text"].rlike(_COMMA_FROM))


def table_lineage(log: DataFrame, id_col: str = "query_id", sql_col: str = "sql") -> DataFrame:
    """(id, direction, table_name) per distinct table read ('input') or written ('output')."""
    c = log.where(F.col(sql_col).isNotNull()).select(
        id_col, clean_sql(F.col(sql_col)).alias("_c"))
    c = c.withColumn("_unsupported", is_unsupported(F.col("_c")))
    unsupported = c.where(F.col("_unsupported")).select(
        id_col, F.lit("unsupported").alias("direction"),
        F.lit(None).cast("string").alias("table_name"))
    ok = c.where(~F.col("_unsupported"))
    ctes = F.regexp_extract_all(F.col("_c"), F.lit(_CTE), 1)
    inputs = F.array_except(F.regexp_extract_all(F.col("_c"), F.lit(_INPUT), 1), ctes)
    outputs = F.array_distinct(F.regexp_extract_all(F.col("_c"), F.lit(_OUTPUT), 1))
    edges = ok.select(id_col, F.explode(F.array_union(
        F.transform(inputs, lambda t: F.struct(F.lit("input").alias("d"), t.alias("t"))),
        F.transform(outputs, lambda t: F.struct(F.lit("output").alias("d"), t.alias("t")))))
        .alias("_e"))
    found = edges.select(id_col, F.col("_e.d").alias("direction"),
                         F.col("_e.t").alias("table_name"))
    return found.unionByName(unsupported)


def table_usage(lineage: DataFrame, id_col: str = "query_id") -> DataFrame:
    """Per table, distinct statements reading it and writing it."""
    edges = lineage.where(F.col("direction").isin("input", "output"))
    return edges.groupBy("table_name").agg(
        F.count_distinct(F.when(F.col("direction") == "input", F.col(id_col))).alias("readers"),
        F.count_distinct(F.when(F.col("direction") == "output", F.col(id_col))).alias("writers"))


def first_arrivals(lineage: DataFrame, log: DataFrame) -> DataFrame:
    """Where wrong data in each table would have been carried, and by which statement first.

    ``lineage`` is the result of :func:`table_lineage` and ``log(query_id,
    submitted_at)`` orders the statements.  Returns ``(source_table,
    target_table, query_id, submitted_at)``.

    Each round carries the arrivals that the last one found or made earlier over
    the next copy from there to any other table.  That copy is found by a window
    over arrivals and copies in the order of time, not by pairing them all.
    """
    at = F.struct("submitted_at", "query_id")
    ends = lineage.join(log.select("query_id", at.alias("at")), "query_id").select("direction", "table_name", "query_id", "at")
    reads, writes = (ends.where(F.col("direction") == way).select("query_id", "at", F.col("table_name").alias(name))
                     for way, name in (("input", "from"), ("output", "to")))
    copies = written(reads.join(writes.drop("at"), "query_id").select("from", "to", "at"), "copies")
    routes = copies.select("from", "to").distinct()
    # The source itself is affected before the first statement.
    new = reads.select(F.col("from").alias("source"), F.col("from").alias("table"), F.lit(None).cast(copies.schema["at"].dataType).alias("at")).distinct()
    known = new
    # From the latest to the earliest: the last copy passed is the next one in time, and never of the same statement.
    later = Window.partitionBy("from", "to").orderBy(F.desc("at"), F.col("source").isNull()).rowsBetween(Window.unboundedPreceding, -1)
    while True:
        waiting = new.join(routes, F.col("table") == F.col("from")).select("from", "to", "at", "source")
        line = waiting.unionByName(copies.withColumn("source", F.lit(None).cast("string")))
        next_copy = F.last(F.when(F.col("source").isNull(), F.col("at")), ignorenulls=True).over(later)
        reached = line.withColumn("next", next_copy).where("source is not null and next is not null and to <> source")
        reached = reached.groupBy("source", F.col("to").alias("table")).agg(F.min("next").alias("at"))
        before = known.select("source", "table", F.col("at").alias("old"))
        new = written(reached.join(before, ["source", "table"], "left").where("old is null or at < old").drop("old"), "arrivals")
        if new.isEmpty():
            break
        known = written(known.unionByName(new).groupBy("source", "table").agg(F.min("at").alias("at")), "known")
    return known.where("at is not null").select(
        F.col("source").alias("source_table"), F.col("table").alias("target_table"), "at.query_id", "at.submitted_at")


_QUOTED = r"'(?:[^']|'')*+(?:'|\z)"
# Stands behind what the first pass found; no text holds this code point.
_MARK = "\uffff"
_NUMBER = r"(?<![\p{L}\p{N}_.])[0-9]+(?:\.[0-9]+)?(?![\p{L}\p{N}_.])"


def statement_pattern(sql: Column) -> Column:
    """A statement without what may differ from one submission to the next.

    Comments become a space, single-quoted literals and numbers a '?', A-Z
    becomes lower case, and runs of white space become one space.
    """
    # One pass finds comments and literals, so that neither is looked for inside the other.
    found = F.regexp_replace(sql, rf"(?s)({_QUOTED})|--[^\n\r]*+|/\*.*?(?:\*/|\z)", "$1" + _MARK)
    bare = F.translate(F.regexp_replace(found, rf"'(?:[^'{_MARK}]|'')*+'?{_MARK}", "?"), _MARK, " ")
    lower = F.translate(F.regexp_replace(bare, _NUMBER, "?"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.trim(F.regexp_replace(lower, r"[ \t\n\x0B\f\r]+", " "))
