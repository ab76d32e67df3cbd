"""Control-stream operators: replacement rules and a broadcast factor.

Both inputs share one arrival order (``seq``).  A rule or factor affects only
rows that arrive after it; nothing is applied retroactively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import non_empty_pieces
from eventide.operators.ordering import DEFAULT_ROWS_PER_BUCKET, Scan, ordered_scan


def pieces(lines: DataFrame, seq: str = "seq", line: str = "line") -> DataFrame:
    """(seq, pos, piece): a line split on single spaces, empty pieces dropped."""
    return lines.select(seq, F.posexplode(non_empty_pieces(F.col(line))).alias("pos", "piece")) \
                .withColumn("pos", F.col("pos").cast("int"))


def parse_rule(piece: Column) -> tuple[Column, Column]:
    """'from,to[,...]' to (from, to); pieces without two fields give nulls.

    Trailing empty fields are dropped first, so 'a,' is not a rule.
    """
    fields = F.split(F.regexp_replace(piece, ",+\\z", ""), ",", -1)
    ok = piece.contains(",") & (F.size(fields) >= 2)
    return F.when(ok, F.get(fields, 0)), F.when(ok, F.get(fields, 1))


def rule_history(rule_lines: DataFrame) -> DataFrame:
    """Every rule of the control lines: (seq, pos, from_token, to_token)."""
    p = pieces(rule_lines)
    frm, to = parse_rule(F.col("piece"))
    return (p.select("seq", "pos", frm.alias("from_token"), to.alias("to_token"))
             .where(F.col("from_token").isNotNull()))


def latest_rules(rules: DataFrame) -> DataFrame:
    """The rule table after all rules: per from_token, the rule with largest (seq, pos)."""
    order = F.struct("seq", "pos")
    return rules.groupBy("from_token").agg(
        F.max_by("to_token", order).alias("to_token"),
        F.max_by("seq", order).alias("rule_seq"))


def rule_scan() -> Scan:
    """The latest earlier rule of a key, over rows built by ``keyed_rule_rows``."""
    return Scan("_rule_to", "last", F.when(F.col("_is_rule"), F.struct(F.col("_to").alias("to"))))


def keyed_rule_rows(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """Tokens and rules in one frame keyed by the token they concern."""
    t = tokens.select("seq", "pos", F.col("token").alias("_key"), F.col("token"),
                      F.lit(None).cast("string").alias("_to"), F.lit(False).alias("_is_rule"))
    r = rules.select("seq", "pos", F.col("from_token").alias("_key"),
                     F.lit(None).cast("string").alias("token"),
                     F.col("to_token").alias("_to"), F.lit(True).alias("_is_rule"))
    return t.unionByName(r)


def replace_by_rules(tokens: DataFrame, rules: DataFrame,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     carry: DataFrame | None = None) -> DataFrame:
    """Replace each token by the latest earlier rule for it, else keep it.

    tokens: (seq, pos, token); rules: (seq, pos, from_token, to_token).
    Rules and tokens are unioned per token and scanned in (seq, pos) order;
    the scan is split by token and arrival range, so a hot token does not
    land in a single task.
    """
    scanned = ordered_scan(keyed_rule_rows(tokens, rules), "seq", [rule_scan()],
                           keys=["_key"], tiebreak=["pos"], rows_per_bucket=rows_per_bucket,
                           carry=carry)
    return (scanned.where(~F.col("_is_rule"))
                   .select("seq", "pos", "token",
                           F.coalesce(F.col("_rule_to.to"), F.col("token")).alias("output")))


def factor_scan() -> Scan:
    """The latest earlier factor, over rows built by ``factor_rows``."""
    return Scan("factor", "last", F.col("_f"))


def factor_rows(values: DataFrame, factors: DataFrame) -> DataFrame:
    v = values.select("seq", F.col("value").cast("bigint").alias("value"),
                      F.lit(None).cast("bigint").alias("_f"))
    f = factors.select("seq", F.lit(None).cast("bigint").alias("value"),
                       F.col("factor").cast("bigint").alias("_f"))
    return v.unionByName(f)


def scale_step(values: DataFrame, factors: DataFrame, waiting: DataFrame | None = None,
               carry: DataFrame | None = None,
               rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Scale one stretch of input; returns (emitted rows, values still waiting).

    ``waiting`` (seq, value) are values from earlier input that arrived before
    any factor; ``carry`` (one row, column factor) the latest earlier factor.
    """
    scanned = ordered_scan(factor_rows(values, factors), "seq", [factor_scan()],
                           rows_per_bucket=rows_per_bucket, carry=carry)
    vals = scanned.where(F.col("value").isNotNull()).select("seq", "value", "factor")
    direct = vals.where(F.col("factor").isNotNull())
    pending = vals.where(F.col("factor").isNull()).select("seq", "value")
    if waiting is not None:
        pending = waiting.select("seq", F.col("value").cast("bigint")).unionByName(pending)
    # The first value with a factor: one row, so broadcasting it is safe.
    release = direct.agg(F.min_by(F.struct("seq", "factor"), "seq").alias("_r")) \
                    .where(F.col("_r").isNotNull()) \
                    .select(F.col("_r.seq").alias("_rseq"), F.col("_r.factor").alias("_rfac"))
    released = pending.crossJoin(F.broadcast(release))
    out_direct = direct.select(F.col("seq").alias("value_seq"), "value", "factor",
                               (F.col("value") * F.col("factor")).alias("product"),
                               F.col("seq").alias("release_seq"))
    out_released = released.select(F.col("seq").alias("value_seq"), "value",
                                   F.col("_rfac").alias("factor"),
                                   (F.col("value") * F.col("_rfac")).alias("product"),
                                   F.col("_rseq").alias("release_seq"))
    still = pending.join(F.broadcast(release), how="left_anti", on=F.lit(True))
    return out_direct.unionByName(out_released), still


def scale_by_factor(values: DataFrame, factors: DataFrame,
                    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Multiply each value by the latest earlier factor.

    values: (seq, value); factors: (seq, factor).  Values that arrive before
    any factor wait; the first value that has a factor releases them with its
    own factor.  Values still waiting at the end are never emitted.
    Output: value_seq, value, factor, product (64-bit), release_seq.
    """
    emitted, _ = scale_step(values, factors, rows_per_bucket=rows_per_bucket)
    return emitted
