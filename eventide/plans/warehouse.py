"""Warehouse jobs: key/value loads, student and exam tables, grids and diffs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_int32
from eventide.functions.payload import format_record
from eventide.operators.joins import array_only_in, broadcast_if_small, membership_diff
from eventide.session import fresh_dir
from eventide.sources.tables import read_table
from eventide.sources.warehouse import append_by_name, append_by_position, create_table, fresh_database

KV_SEPARATOR = "\u0001"
KV_COLUMNS = "key INT, value STRING"
STUDENT_COLUMNS = "student_id BIGINT, student_name STRING"


# --- key/value text --------------------------------------------------------

def parse_kv(lines: DataFrame, line: str = "line") -> DataFrame:
    """Ctrl-A delimited 'key<sep>value' lines to (key INT, value STRING).

    key is the first field when it is a decimal 32-bit integer, else null;
    value is the second field as written, null without a separator; further
    fields are ignored.
    """
    fields = F.split(F.col(line), KV_SEPARATOR, -1)
    return lines.select(parse_int32(F.get(fields, 0)).alias("key"),
                        F.get(fields, 1).alias("value"))


def load_kv_lines(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Create the key/value table if absent and append the parsed lines."""
    create_table(spark, table, KV_COLUMNS)
    append_by_position(parse_kv(lines), table)


def load_kv_file(spark: SparkSession, path: str, table: str) -> None:
    """Append a Ctrl-A delimited text file to the key/value table; the file stays."""
    load_kv_lines(spark, spark.read.text(path).withColumnRenamed("value", "line"), table)


def kv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a load of the key/value lines produces."""
    return parse_kv(read_table(spark, data_dir, "kv_lines"))


def kv_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a key/value database and table if absent, append the lines, read back."""
    db = fresh_database(spark, "kv")
    table = f"{db}.kv_records"
    load_kv_lines(spark, read_table(spark, data_dir, "kv_lines"), table)
    return spark.table(table)


def kv_files_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write two text files, append one after the other to the same key/value table, and read it back.

    The first holds the key/value lines, the second the inline records.  Both files stay.
    """
    table = f"{fresh_database(spark, 'kv_files')}.kv_records"
    inline = inline_records(spark).select(F.concat_ws(KV_SEPARATOR, "record_key", "record_value").alias("line"))
    for name, lines in (("kv-first", read_table(spark, data_dir, "kv_lines")), ("kv-second", inline)):
        path = fresh_dir(spark, name)
        lines.select("line").write.text(path)
        load_kv_file(spark, path, table)
    return spark.table(table)


def kv_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of key/value rows, malformed and repeated lines included."""
    return kv_records(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def kv_small_keys_sorted(spark: SparkSession, data_dir: str, below: int = 10) -> DataFrame:
    """Rows with key below ``below``, in ascending key order."""
    return (kv_records(spark, data_dir).where(F.col("key") < below)
            .select("key", "value").orderBy("key"))


def kv_formatted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row as the text 'Key: k, Value: v' (nulls print as 'null')."""
    return kv_records(spark, data_dir).select(
        format_record("Key: %s, Value: %s", F.col("key"), F.col("value")).alias("record"))


def inline_records(spark: SparkSession, n: int = 99) -> DataFrame:
    """Inline table of keys 1..n with 'val_<key>'."""
    return spark.range(1, n + 1).select(
        F.col("id").cast("int").alias("record_key"),
        F.concat(F.lit("val_"), F.col("id").cast("string")).alias("record_value"))


def kv_join_inline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key/value rows joined through SQL with an inline view of keys 1 to 99."""
    view = f"records_{uuid.uuid4().hex[:8]}"
    kv_view = f"kv_{uuid.uuid4().hex[:8]}"
    # The inline table has a fixed 99 rows, so it is broadcast.
    F.broadcast(inline_records(spark)).createOrReplaceTempView(view)
    kv_records(spark, data_dir).createOrReplaceTempView(kv_view)
    return spark.sql(f"SELECT k.key, k.value, r.record_key, r.record_value "
                     f"FROM {kv_view} k JOIN {view} r ON k.key = r.record_key")


# --- students, subjects, examinations --------------------------------------

def students_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a typed student table if absent, append by name, query through SQL."""
    db = fresh_database(spark, "school")
    table = f"{db}.students"
    create_table(spark, table, STUDENT_COLUMNS)
    students = read_table(spark, data_dir, "students")
    append_by_name(students.select("student_name", "student_id"), table)
    view = f"students_{uuid.uuid4().hex[:8]}"
    spark.table(table).createOrReplaceTempView(view)
    return spark.sql(f"SELECT student_id, student_name FROM {view}")


def append_missing_students(students: DataFrame, table: str) -> None:
    """Append a row without a name for each ``student_id`` that the table doesn't hold yet; null ids are left out."""
    held = students.sparkSession.table(table).select("student_id")
    new = students.where("student_id is not null").select("student_id").distinct().join(held, "student_id", "left_anti")
    append_by_name(new.withColumn("student_name", F.lit(None).cast("string")), table)


def student_roster_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the students, append exam takers who are missing among them, and read the table back."""
    table = f"{fresh_database(spark, 'roster')}.students"
    create_table(spark, table, STUDENT_COLUMNS)
    append_by_name(read_table(spark, data_dir, "students"), table)
    append_missing_students(read_table(spark, data_dir, "examinations"), table)
    return spark.table(table)


def json_people_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write students as JSON lines (null names omitted), read back under a schema."""
    path = fresh_dir(spark, "people-json")
    (read_table(spark, data_dir, "students").write.mode("errorifexists")
        .option("ignoreNullFields", "true").json(path))
    return spark.read.schema(STUDENT_COLUMNS).json(path)


def pair_grid(students: DataFrame, subjects: DataFrame) -> DataFrame:
    """Every student row with every subject row.

    The subject table is a small dimension; it is broadcast only after its
    size has been checked, otherwise the planner picks a shuffled product.
    """
    return students.crossJoin(broadcast_if_small(subjects))


def attendance_counts(students: DataFrame, subjects: DataFrame, exams: DataFrame) -> DataFrame:
    """Exams per student and subject for the full grid, zeros included.

    Exams are counted per (student, subject) before the join, so the grid is
    joined to one row per pair rather than to every exam.
    """
    counted = (exams.where(F.col("student_id").isNotNull() & F.col("subject_name").isNotNull())
                    .groupBy("student_id", "subject_name").agg(F.count(F.lit(1)).alias("attend")))
    grid = pair_grid(students, subjects).select("student_id", "student_name", "subject_name")
    return (grid.join(counted, ["student_id", "subject_name"], "left")
                .select("student_id", "student_name", "subject_name",
                        F.coalesce("attend", F.lit(0)).alias("attend")))


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return pair_grid(read_table(spark, data_dir, "students"), read_table(spark, data_dir, "subjects"))


def students_subjects_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every student paired with every subject."""
    return _grid(spark, data_dir).select("student_id", "student_name", "subject_name", "credits")


def attendance_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of exams for every student and subject pair, zeros included."""
    return attendance_counts(read_table(spark, data_dir, "students"),
                             read_table(spark, data_dir, "subjects"),
                             read_table(spark, data_dir, "examinations"))


def grid_exam_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student-subject grid left-joined to examinations on both keys."""
    exams = read_table(spark, data_dir, "examinations")
    grid = _grid(spark, data_dir).select("student_id", "student_name", "subject_name")
    return (grid.join(exams, ["student_id", "subject_name"], "left")
                .select("student_id", "student_name", "subject_name",
                        "exam_year", "exam_date", "score"))


def exam_scored_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (student, subject): exams, and how many carry a score."""
    return (read_table(spark, data_dir, "examinations")
            .groupBy("student_id", "subject_name")
            .agg(F.count(F.lit(1)).alias("exams"), F.count("score").alias("scored")))


def max_score_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest exam score per year."""
    return (read_table(spark, data_dir, "examinations")
            .groupBy("exam_year").agg(F.max("score").alias("max_score")))


def exam_snapshot_diff(spark: SparkSession, data_dir: str,
                       old_year: str = "2025", new_year: str = "2026") -> DataFrame:
    """Student ids lost and added between two yearly snapshots, duplicates kept."""
    exams = read_table(spark, data_dir, "examinations")
    old = exams.where(F.col("exam_year") == old_year).select("student_id")
    new = exams.where(F.col("exam_year") == new_year).select("student_id")
    return membership_diff(old, new, "student_id")


def subject_list_diff(spark: SparkSession, data_dir: str,
                      first_year: str = "2025", second_year: str = "2026") -> DataFrame:
    """Per student, subjects sat only in the first year and only in the second.

    Each year's list is ordered by exam date, then subject (nulls last), one
    entry per exam; the differences keep order and duplicates.
    """
    exams = (read_table(spark, data_dir, "examinations")
             .where(F.col("student_id").isNotNull()
                    & F.col("exam_year").isin(first_year, second_year)))
    entry = F.struct(F.col("exam_date"), F.col("subject_name").isNull(), F.col("subject_name"))

    def year_list(year: str):
        items = F.sort_array(F.collect_list(F.when(F.col("exam_year") == year, entry)))
        return F.transform(items, lambda e: e["subject_name"])

    lists = exams.groupBy("student_id").agg(year_list(first_year).alias("_first"),
                                            year_list(second_year).alias("_second"))
    return lists.select("student_id",
                        array_only_in("_first", "_second").alias("only_first"),
                        array_only_in("_second", "_first").alias("only_second"))


# --- reference SQL (DuckDB, tables registered as views) --------------------

_KV_PARSED = """
  SELECT CASE WHEN regexp_matches(f[1], '^-?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS key,
         CASE WHEN len(f) >= 2 THEN f[2] END AS value
  FROM (SELECT CASE WHEN line = '' THEN [] ELSE string_split(line, chr(1)) END AS f
        FROM kv_lines)
"""

KV_TABLE_LOAD_SQL = "SELECT key, value FROM (" + _KV_PARSED + ")"
# Line breaks inside a line begin a new one when the lines are stored as text.
KV_FILES_APPEND_SQL = """
WITH kv_lines AS (
  SELECT unnest(string_split(regexp_replace(line, '\\r\\n|\\r', chr(10), 'g'), chr(10))) AS line FROM main.kv_lines)
SELECT key, value FROM (""" + _KV_PARSED + """)
UNION ALL SELECT CAST(i AS INTEGER), 'val_' || i FROM range(1, 100) r(i)
"""
KV_COUNT_SQL = "SELECT count(*) AS n FROM kv_lines"
KV_SMALL_KEYS_SORTED_SQL = "SELECT key, value FROM (" + _KV_PARSED + ") WHERE key < 10"
KV_FORMATTED_SQL = ("SELECT 'Key: ' || coalesce(CAST(key AS VARCHAR), 'null') || ', Value: ' || "
                    "coalesce(value, 'null') AS record FROM (" + _KV_PARSED + ")")
KV_JOIN_INLINE_RECORDS_SQL = """
SELECT k.key, k.value, CAST(r.i AS INTEGER) AS record_key, 'val_' || r.i AS record_value
FROM (""" + _KV_PARSED + """) k JOIN range(1, 100) r(i) ON k.key = r.i
"""

STUDENTS_TABLE_INSERT_SQL = "SELECT student_id, student_name FROM students"
STUDENT_ROSTER_APPEND_SQL = """
SELECT student_id, student_name FROM students
UNION ALL
SELECT DISTINCT student_id, NULL FROM examinations
WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT student_id FROM students)
"""
JSON_PEOPLE_LOAD_SQL = "SELECT student_id, student_name FROM students"

STUDENTS_SUBJECTS_CROSS_SQL = """
SELECT s.student_id, s.student_name, j.subject_name, j.credits
FROM students s CROSS JOIN subjects j
"""

ATTENDANCE_GRID_SQL = """
SELECT s.student_id, s.student_name, j.subject_name, count(e.student_id) AS attend
FROM students s CROSS JOIN subjects j
LEFT JOIN examinations e ON e.student_id = s.student_id AND e.subject_name = j.subject_name
GROUP BY s.student_id, s.student_name, j.subject_name
"""

GRID_EXAM_LEFT_JOIN_SQL = """
SELECT s.student_id, s.student_name, j.subject_name, e.exam_year, e.exam_date, e.score
FROM students s CROSS JOIN subjects j
LEFT JOIN examinations e ON e.student_id = s.student_id AND e.subject_name = j.subject_name
"""

EXAM_SCORED_COUNTS_SQL = """
SELECT student_id, subject_name, count(*) AS exams, count(score) AS scored
FROM examinations GROUP BY student_id, subject_name
"""

MAX_SCORE_BY_YEAR_SQL = "SELECT exam_year, max(score) AS max_score FROM examinations GROUP BY exam_year"

EXAM_SNAPSHOT_DIFF_SQL = """
WITH o AS (SELECT student_id FROM examinations WHERE exam_year = '2025'),
     n AS (SELECT student_id FROM examinations WHERE exam_year = '2026')
SELECT 'lost' AS change, student_id FROM o
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.student_id IS NOT DISTINCT FROM o.student_id)
UNION ALL
SELECT 'added' AS change, student_id FROM n
WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.student_id IS NOT DISTINCT FROM n.student_id)
"""

SUBJECT_LIST_DIFF_SQL = """
WITH e AS (
  SELECT student_id, exam_year, exam_date, subject_name FROM examinations
  WHERE student_id IS NOT NULL AND exam_year IN ('2025', '2026')),
l AS (
  SELECT student_id,
    coalesce(list(subject_name ORDER BY exam_date, subject_name NULLS LAST)
             FILTER (WHERE exam_year = '2025'), []) AS f,
    coalesce(list(subject_name ORDER BY exam_date, subject_name NULLS LAST)
             FILTER (WHERE exam_year = '2026'), []) AS s
  FROM e GROUP BY student_id)
SELECT student_id,
  list_filter(f, lambda x: NOT coalesce(list_bool_or(
    list_transform(s, lambda y: y IS NOT DISTINCT FROM x)), false)) AS only_first,
  list_filter(s, lambda x: NOT coalesce(list_bool_or(
    list_transform(f, lambda y: y IS NOT DISTINCT FROM x)), false)) AS only_second
FROM l
"""
