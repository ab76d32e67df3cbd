"""Statement patterns against a scan of the text, character by character.  All statements are made up."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from eventide.operators.lineage import statement_pattern


def scanned(sql: str) -> str:
    out, i = "", 0
    while i < len(sql):
        if sql.startswith("--", i):
            while i < len(sql) and sql[i] not in "\r\n":
                i += 1
            out += " "
        elif sql.startswith("/*", i):
            end = sql.find("*/", i + 2)
            i, out = (len(sql) if end < 0 else end + 2), out + " "
        elif sql[i] == "'":
            i += 1
            while i < len(sql) and (sql[i] != "'" or sql.startswith("''", i)):
                i += 2 if sql[i] == "'" else 1
            i, out = i + 1, out + "?"
        else:
            i, out = i + 1, out + sql[i]
    out = re.sub(r"(?<![\w.])[0-9]+(\.[0-9]+)?(?![\w.])", "?", out)
    out = "".join(c.lower() if "A" <= c <= "Z" else c for c in out)
    return re.sub(r"[ \t\n\v\f\r]+", " ", out).strip(" ")


def test_patterns_equal_a_scan(spark):
    random.seed(1)
    parts = ["'", "''", "--", "/*", "*/", "/", "-", "\n", "\r", " ", "  ", "A", "é", "É", "t1", "12", "3.5", "1.2.3", ".", "_", ",", "select"]
    texts = ["SELECT a1 FROM t -- x", "select a1\nfrom t", "x = 'it''s -- no' and y=5", "", "'open"] + [
        "".join(random.choices(parts, k=random.randint(1, 14))) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "sql string").select("sql", statement_pattern(F.col("sql")).alias("p")).collect()
    assert {r.sql: r.p for r in rows} == {t: scanned(t) for t in texts}
