"""Jobs over the shared text control feed (topics 'words', 'rules', 'values', 'factors').

``seq`` is the arrival order across all topics; ``recv_ts`` the arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_int64, parse_signed_int32
from eventide.functions.text import by_non_word, by_space, non_empty_pieces, utf16_length
from eventide.operators import rules as rule_ops
from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET
from eventide.sources.tables import read_table


def feed(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    df = read_table(spark, data_dir, "control_feed")
    return df.where(F.col("topic").isin(*topics)) if topics else df


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed(spark, data_dir, "words")


def count_words(lines: DataFrame, tokenizer=by_space) -> DataFrame:
    """Occurrences per token (exact, case-sensitive; the empty token counts)."""
    return (lines.select(F.explode(tokenizer(F.col("line"))).alias("word"))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def parsed_values(lines: DataFrame) -> DataFrame:
    """Lines that are decimal 64-bit integers, with their parity (sign of the value)."""
    v = lines.select("seq", "recv_ts", parse_int64(F.col("line")).alias("value"))
    return v.where(F.col("value").isNotNull()).withColumn("parity", F.col("value") % 2)


# --- jobs -----------------------------------------------------------------

def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each space-separated token over all word lines."""
    return count_words(word_lines(spark, data_dir))


def line_tokenizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word line, its tokens under the three tokenizers."""
    line = F.col("line")
    return word_lines(spark, data_dir).select(
        "seq", by_space(line).alias("by_space"), by_non_word(line).alias("by_non_word"),
        non_empty_pieces(line).alias("non_empty"))


def windowed_word_count(spark: SparkSession, data_dir: str, size: str = "3 seconds") -> DataFrame:
    """Non-word-separated tokens counted per tumbling window of arrival time."""
    toks = word_lines(spark, data_dir).select(
        F.window("recv_ts", size).start.alias("window_start"),
        F.explode(by_non_word(F.col("line"))).alias("word"))
    return toks.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("count"))


def window_all_count(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Word lines received per tumbling window of arrival time."""
    return (word_lines(spark, data_dir)
            .groupBy(F.window("recv_ts", size).start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("lines")))


def arrival_window_sum(spark: SparkSession, data_dir: str, size: str = "5 seconds") -> DataFrame:
    """Per arrival window and parity, the sum of received values."""
    v = parsed_values(feed(spark, data_dir, "values"))
    return (v.groupBy(F.window("recv_ts", size).start.alias("window_start"), "parity")
             .agg(F.sum("value").alias("total")))


def sum_by_modulus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of all received values grouped by their remainder modulo 2."""
    v = parsed_values(feed(spark, data_dir, "values"))
    return v.groupBy("parity").agg(F.sum("value").alias("total"))


def total_line_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total length of the word lines in UTF-16 code units."""
    return word_lines(spark, data_dir).agg(
        F.coalesce(F.sum(utf16_length(F.col("line"))), F.lit(0)).cast("bigint")
         .alias("total_length"))


def data_tokens(lines: DataFrame) -> DataFrame:
    p = rule_ops.pieces(lines)
    return p.select("seq", "pos", F.col("piece").alias("token"))


def replace_by_rules(spark: SparkSession, data_dir: str,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Each word token replaced by the latest rule for it that arrived earlier."""
    tokens, rules = tokens_and_rules(feed(spark, data_dir, "words", "rules"))
    return rule_ops.replace_by_rules(tokens, rules, rows_per_bucket)


def latest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The replacement rule table after the whole feed."""
    return rule_ops.latest_rules(rule_ops.rule_history(feed(spark, data_dir, "rules")))


def values_and_factors(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(seq, value) and (seq, factor) of feed rows; unparsable lines are dropped."""
    num = parse_signed_int32(F.col("line"))
    values = df.where((F.col("topic") == "values") & num.isNotNull()) \
               .select("seq", num.alias("value"))
    factors = df.where((F.col("topic") == "factors") & num.isNotNull()) \
                .select("seq", num.alias("factor"))
    return values, factors


def tokens_and_rules(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Word tokens (seq, pos, token) and rules (seq, pos, from_token, to_token) of feed rows."""
    tokens = data_tokens(df.where(F.col("topic") == "words"))
    rules = rule_ops.rule_history(df.where(F.col("topic") == "rules"))
    return tokens, rules


def scale_by_factor(spark: SparkSession, data_dir: str,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Values multiplied by the latest factor, early values released by the next value."""
    values, factors = values_and_factors(feed(spark, data_dir, "values", "factors"))
    return rule_ops.scale_by_factor(values, factors, rows_per_bucket)


# --- reference SQL (DuckDB, tables registered as views) --------------------

_WORDS = "SELECT seq, recv_ts, line FROM control_feed WHERE topic = 'words'"

_BY_SPACE = """CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END"""

_BY_NON_WORD = """CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, '[^A-Za-z0-9_]+$', '') = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(regexp_replace(line, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+')
     END"""

_NON_EMPTY = "list_filter(string_split(line, ' '), lambda x: x <> '')"

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_BY_SPACE}) AS word FROM ({_WORDS}))
GROUP BY word
"""

LINE_TOKENIZATIONS_SQL = f"""
SELECT seq, {_BY_SPACE} AS by_space, {_BY_NON_WORD} AS by_non_word, {_NON_EMPTY} AS non_empty
FROM ({_WORDS})
"""

WINDOWED_WORD_COUNT_SQL = f"""
SELECT to_timestamp((epoch_us(recv_ts) // 3000000) * 3) AS window_start, word, count(*) AS count
FROM (SELECT recv_ts, unnest({_BY_NON_WORD}) AS word FROM ({_WORDS}))
GROUP BY 1, 2
"""

WINDOW_ALL_COUNT_SQL = f"""
SELECT to_timestamp((epoch_us(recv_ts) // 5000000) * 5) AS window_start, count(*) AS lines
FROM ({_WORDS}) GROUP BY 1
"""

_VALUES = """
SELECT seq, recv_ts, TRY_CAST(line AS BIGINT) AS value
FROM control_feed WHERE topic = 'values' AND regexp_full_match(line, '-?[0-9]+')
  AND TRY_CAST(line AS BIGINT) IS NOT NULL
"""

ARRIVAL_WINDOW_SUM_SQL = f"""
SELECT to_timestamp((epoch_us(recv_ts) // 5000000) * 5) AS window_start,
       value % 2 AS parity, CAST(sum(value) AS BIGINT) AS total
FROM ({_VALUES}) GROUP BY 1, 2
"""

SUM_BY_MODULUS_SQL = f"""
SELECT value % 2 AS parity, CAST(sum(value) AS BIGINT) AS total FROM ({_VALUES}) GROUP BY 1
"""

TOTAL_LINE_LENGTH_SQL = f"""
SELECT CAST(coalesce(sum(length(line)
         + length(regexp_replace(line, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g'))), 0) AS BIGINT)
       AS total_length
FROM ({_WORDS})
"""

_PIECES = """
SELECT seq, CAST(g.i - 1 AS INTEGER) AS pos, p[g.i] AS piece
FROM (SELECT seq, list_filter(string_split(line, ' '), lambda x: x <> '') AS p
      FROM control_feed WHERE topic = '{topic}') t,
     generate_series(1, CAST(len(p) AS BIGINT)) g(i)
"""

_RULES = """
SELECT seq, pos, f[1] AS from_token, f[2] AS to_token
FROM (SELECT seq, pos, piece, string_split(regexp_replace(piece, ',+$', ''), ',') AS f
      FROM (""" + _PIECES.format(topic="rules") + """))
WHERE contains(piece, ',') AND len(f) >= 2
"""

REPLACE_BY_RULES_SQL = """
WITH t AS (""" + _PIECES.format(topic="words") + """),
r AS (""" + _RULES + """)
SELECT t.seq, t.pos, t.piece AS token,
       coalesce((SELECT r.to_token FROM r WHERE r.from_token = t.piece AND r.seq < t.seq
                 ORDER BY r.seq DESC, r.pos DESC LIMIT 1), t.piece) AS output
FROM t
"""

LATEST_RULES_SQL = """
SELECT from_token, arg_max(to_token, seq * 100000 + pos) AS to_token,
       arg_max(seq, seq * 100000 + pos) AS rule_seq
FROM (""" + _RULES + """) GROUP BY from_token
"""

SCALE_BY_FACTOR_SQL = """
WITH x AS (
  SELECT seq, topic, TRY_CAST(line AS INTEGER) AS v FROM control_feed
  WHERE topic IN ('values', 'factors') AND regexp_full_match(line, '[+-]?[0-9]+')
    AND TRY_CAST(line AS INTEGER) IS NOT NULL),
f AS (SELECT seq, v FROM x WHERE topic = 'factors'),
vals AS (
  SELECT seq, CAST(v AS BIGINT) AS v,
         (SELECT CAST(f.v AS BIGINT) FROM f WHERE f.seq < x.seq ORDER BY f.seq DESC LIMIT 1) AS fac
  FROM x WHERE topic = 'values'),
r AS (SELECT seq AS rseq, fac AS rfac FROM vals WHERE fac IS NOT NULL ORDER BY seq LIMIT 1)
SELECT seq AS value_seq, v AS value, fac AS factor, v * fac AS product, seq AS release_seq
FROM vals WHERE fac IS NOT NULL
UNION ALL
SELECT seq, v, rfac, v * rfac, rseq FROM vals, r WHERE fac IS NULL
"""
