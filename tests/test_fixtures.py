"""Small hand-built inputs with literal expected rows, one per operator family."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventide.functions.text import by_non_word, by_space, non_empty_pieces, utf16_length
from eventide.operators import lateness as late_ops
from eventide.operators import rules as rule_ops
from eventide.operators.joins import array_only_in, membership_diff
from eventide.operators.lineage import table_lineage, table_usage
from eventide.operators.sequences import heartbeat_segments, small_then_large, state_fold
from eventide.plans import behavior, feed, logs, ticks, timed, warehouse

BASE_S = 1704067200  # 2024-01-01 00:00:00 UTC


def test_tokenizers(spark):
    df = spark.createDataFrame([("a  b ",), (" a",), ("",), ("  ",), ("é,x.",)], "line string")
    rows = df.select(by_space(F.col("line")).alias("s"), by_non_word(F.col("line")).alias("w"),
                     non_empty_pieces(F.col("line")).alias("n")).collect()
    assert [(r.s, r.w, r.n) for r in rows] == [
        (["a", "", "b"], ["a", "b"], ["a", "b"]),
        (["", "a"], ["", "a"], ["a"]),
        ([""], [""], []),
        ([], [], []),
        (["é,x."], ["", "x"], ["é,x."]),
    ]


def test_word_count_keeps_empty_token(spark):
    df = spark.createDataFrame([("a  b ",), ("a",), ("",)], "line string")
    got = {r.word: r["count"] for r in feed.count_words(df).collect()}
    assert got == {"a": 2, "": 2, "b": 1}


def test_utf16_length(spark):
    df = spark.createDataFrame([("abc",), ("",), ("a\U0001F600",)], "line string")
    assert df.agg(F.sum(utf16_length(F.col("line")))).first()[0] == 6


def test_hot_items_fixture(spark):
    views = [(10, 0), (10, 10), (10, 20), (20, 30), (20, 40), (30, 50), (40, 60), (40, 300)]
    rows = [(1, i, 1, "pv", BASE_S + t) for i, t in views] + [(1, 40, 1, "buy", BASE_S + 70)]
    df = spark.createDataFrame(rows, behavior.BEHAVIOR_SCHEMA)
    got = [(r.window_end.timestamp() - BASE_S, r.item_rank, r.item_id, r.view_count)
           for r in behavior.hot_items_of(df).collect()]
    want = [(300, 1, 10, 3), (300, 2, 20, 2), (300, 3, 30, 1), (3900, 1, 40, 1)]
    for end in range(600, 3601, 300):
        want += [(end, 1, 10, 3), (end, 2, 20, 2), (end, 3, 40, 2)]
    assert sorted(got) == sorted(want) and len(got) == 37


def test_hot_items_ignores_dirty_behaviour(spark):
    rows = [(1, 5, 1, "pv", BASE_S), (1, 6, 1, "PV", BASE_S), (1, 6, 1, " pv", BASE_S),
            (1, 6, 1, None, BASE_S), (1, None, 1, "pv", BASE_S), (1, 7, 1, "pv", None)]
    df = spark.createDataFrame(rows, behavior.BEHAVIOR_SCHEMA)
    assert {r.item_id for r in behavior.hot_items_of(df).collect()} == {5}


def test_lateness_fixture(spark):
    names = "abcdefg"
    secs = [1, 4, 2, 8, 3, 10, 4]
    lines = [(i + 1, f"1,{names[i]},2024-01-01 00:00:{secs[i]:02d}") for i in range(7)]
    df = spark.createDataFrame(lines, "seq long, line string")
    parsed = timed.parse_timed_records(df)
    c = late_ops.classify(late_ops.watermark_trace(parsed.where("valid"), 3000), 5000, 2000)
    status = {r.seq: r.status for r in c.collect()}
    assert status == {1: "on_time", 2: "on_time", 3: "on_time", 4: "on_time",
                      5: "late_accepted", 6: "on_time", 7: "too_late"}
    base = BASE_S * 1000
    fir = late_ops.window_firings(c, ["idx"], 5000, 3000)
    got = sorted((r.window_start_ms - base, r.firing_no, r.kind, r.trigger_seq, r.names, r.num,
                  r.last_event_ms - base) for r in fir.collect())
    assert got == [(0, 1, "regular", 4, "a b c", 3, 2000),
                   (0, 2, "late", 5, "a b c e", 4, 3000),
                   (5000, 1, "final", None, "d", 1, 8000),
                   (10000, 1, "final", None, "f", 1, 10000)]


def test_timed_parse_flags_bad_lines(spark):
    # Deliberately malformed lines, made up for the test.
    lines = ["1,a,2026-03-02 10:00:00", "1,a,2026-02-30 10:00:00", "x,a,2026-03-02 10:00:00",
             "1,a,2026-03-02T10:00:00", "1,a", "", " 1,a,2026-03-02 10:00:00",
             "2,,2026-03-02 10:00:01,extra,", "1,a,2026-03-02 10:00:00 "]
    df = spark.createDataFrame(list(enumerate(lines)), "seq long, line string")
    got = {r.seq: (r.valid, r.idx, r.name) for r in timed.parse_timed_records(df).collect()}
    assert got[0] == (True, 1, "a")
    assert got[7] == (True, 2, "")
    assert [got[i][0] for i in (1, 2, 3, 4, 5, 6, 8)] == [False] * 7


def test_log_fixture(spark):
    # Made-up log lines covering the payload shapes.
    lines = ['t1 [{"source":{"app":"shop","mode":"web"}},{"x":1}]',
             't2 [{"source":{"app":7,"mode":true}}]',
             't3 [{"source":{"app":"mail"}}]',
             't4 no payload',
             't5 [{"source":',
             't6 [{"source":{"app":"a"}}] trailing',
             't7 [{"source":"text"},{"source":{"app":"b","mode":"m"}}]',
             't8 [{"source":null}, 5]']
    df = spark.createDataFrame([(i + 1, "2026-03-05", None, l) for i, l in enumerate(lines)],
                               "log_id long, dt string, logged_at timestamp, line string")
    apps = sorted((r.log_id, r.elem_pos, r.app) for r in logs.flatten_apps(df).collect())
    assert apps == [(1, 0, "shop"), (1, 1, None), (2, 0, "7"), (3, 0, "mail"), (4, None, None),
                    (5, None, None), (6, None, None), (7, 0, None), (7, 1, "b"),
                    (8, None, None)]
    items = sorted((r.log_id, r.elem_pos, r.app_name, r.mode)
                   for r in logs.flatten_items(df).collect())
    assert items == [(1, 0, "shop", "web"), (2, 0, "7", "true"), (3, 0, "mail", None),
                     (7, 1, "b", "m")]
    status = {r.log_id: r.status for r in logs.with_payload(df).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "no_payload", 5: "invalid", 6: "invalid",
                      7: "ok", 8: "invalid"}


def test_replace_by_rules_fixture(spark):
    rows = [(1, "words", "x"), (2, "rules", "x,y y,z"), (3, "words", "x y q"),
            (4, "rules", "x,w,extra junk"), (5, "words", "x")]
    df = spark.createDataFrame(rows, "seq long, topic string, line string")
    tokens = feed.data_tokens(df.where("topic = 'words'"))
    rules = rule_ops.rule_history(df.where("topic = 'rules'"))
    for rpb in (1_000_000, 2):
        out = rule_ops.replace_by_rules(tokens, rules, rows_per_bucket=rpb)
        got = [r.output for r in out.orderBy("seq", "pos").collect()]
        assert got == ["x", "y", "z", "q", "w"]
    latest = {r.from_token: (r.to_token, r.rule_seq)
              for r in rule_ops.latest_rules(rules).collect()}
    assert latest == {"x": ("w", 4), "y": ("z", 2)}


def test_scale_by_factor_fixture(spark):
    vals = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (7, 5)], "seq long, value int")
    facs = spark.createDataFrame([(3, 10), (4, 100), (6, -1)], "seq long, factor int")
    for rpb in (1_000_000, 2):
        out = rule_ops.scale_by_factor(vals, facs, rows_per_bucket=rpb)
        got = sorted((r.value_seq, r.product, r.release_seq) for r in out.collect())
        assert got == [(1, 200, 5), (2, 300, 5), (5, 400, 5), (7, -5, 7)]


def test_scale_by_factor_never_released(spark):
    vals = spark.createDataFrame([(1, 2)], "seq long, value int")
    facs = spark.createDataFrame([(3, 10)], "seq long, factor int")
    assert rule_ops.scale_by_factor(vals, facs).count() == 0


def test_pair_averages_fixture(spark):
    rows = [(1, "k1", 3), (2, "k1", 5), (3, "k1", 7), (4, "k1", 4), (5, "k1", 2),
            (6, "k2", -1), (7, "k2", -2)]
    df = spark.createDataFrame(rows, "seq long, name string, count long")
    for rpb in (1_000_000, 2):
        got = sorted((r.name, r.pair_no, r.average)
                     for r in ticks.pair_averages(df, rows_per_bucket=rpb).collect())
        assert got == [("k1", 1, 4), ("k1", 2, 5), ("k2", 1, -1)]


def test_tick_merge_fixture(spark):
    df = spark.createDataFrame([(1, "a", 1, 1000), (2, "b", 1, 6000), (3, "a", 1, 2000)],
                               "seq long, name string, count long, ts_ms long")
    merged = ticks.merge_windows(ticks.tumbling_sums(ticks.clamp_event_time(df)))
    got = sorted((r.window_start_ms, r.names, r.total, r.first_ts_ms) for r in merged.collect())
    assert got == [(0, "a", 1, 1000), (5000, "b_a", 2, 6000)]


def test_small_then_large_fixture(spark):
    df = spark.createDataFrame([(1, 1, 0.5, 0), (2, 1, 600.0, 30), (3, 2, 0.5, 40),
                                (4, 2, 600.0, 100), (5, 3, None, 0), (6, 3, 600.0, 1)],
                               "txn_id long, account_id long, amount double, ts_s long")
    got = [(r.txn_id, r.small_txn_id) for r in small_then_large(df).collect()]
    assert got == [(2, 1)]


def test_heartbeat_fixture(spark):
    ev = [(1, 1, "register", 0), (2, 2, "register", 0), (3, 3, "register", 0),
          (4, 1, "ping", 2500), (5, 2, "ping", 2500), (6, 9, "reboot", 5100)]
    df = spark.createDataFrame(ev, "seq long, entity_id long, op string, ts_ms long")
    seg = {r.entity_id: (r.outcome, r.last_seen_ms) for r in heartbeat_segments(df, 5000).collect()}
    assert seg == {1: ("live", 2500), 2: ("live", 2500), 3: ("expired", 0)}


def test_heartbeat_no_revival_after_expiry(spark):
    ev = [(1, 1, "register", 0), (2, 1, "ping", 6000), (3, 1, "ping", 7000),
          (4, 1, "register", 8000), (5, 1, "unregister", 9000), (6, 1, "ping", 9500)]
    df = spark.createDataFrame(ev, "seq long, entity_id long, op string, ts_ms long")
    got = sorted((r.registered_seq, r.outcome, r.last_seen_ms)
                 for r in heartbeat_segments(df, 5000, rows_per_bucket=2).collect())
    assert got == [(1, "expired", 0), (4, "ended", 8000)]


def test_state_machine_fixture(spark):
    transitions = [("MORNING", "MORNING_FOOD", "AFTERNOON"),
                   ("AFTERNOON", "AFTERNOON_FOOD", "EVENING"),
                   ("EVENING", "EVENING_FOOD", "EVENING")]
    df = spark.createDataFrame([(1, 1, "MORNING_FOOD"), (1, 2, "AFTERNOON_FOOD"),
                                (1, 3, "EVENING_FOOD"), (2, 4, "EVENING_FOOD"), (2, 5, None)],
                               "entity_id long, seq long, op string")
    for rpb in (200_000, 1):
        got = {r.entity_id: (r.final_state, r.accepted, r.rejected, r.last_seq)
               for r in state_fold(df, transitions, "MORNING", rows_per_bucket=rpb).collect()}
        assert got == {1: ("EVENING", 3, 0, 3), 2: ("MORNING", 0, 2, 5)}


def test_membership_diff_fixture(spark):
    old = spark.createDataFrame([("a",), ("a",), ("b",), ("b",), (None,)], "name string")
    new = spark.createDataFrame([("b",), ("c",), (None,)], "name string")
    got = sorted((r.change, r.name) for r in membership_diff(old, new, "name").collect())
    assert got == [("added", "c"), ("lost", "a"), ("lost", "a")]


def test_array_only_in_fixture(spark):
    df = spark.createDataFrame([(["F", "FF", None, "F"], ["FF", "FFF"])],
                               "first array<string>, second array<string>")
    r = df.select(array_only_in("first", "second").alias("a"),
                  array_only_in("second", "first").alias("b")).first()
    assert r.a == ["F", None, "F"] and r.b == ["FFF"]


def test_attendance_grid_fixture(spark):
    st = spark.createDataFrame([(1, "ann"), (2, None)], "student_id long, student_name string")
    sb = spark.createDataFrame([("art", 2), ("math", 3)], "subject_name string, credits int")
    ex = spark.createDataFrame([(1, "math"), (1, "math"), (1, "art"), (1, "Math"), (None, "art")],
                               "student_id long, subject_name string")
    got = sorted((r.student_id, r.subject_name, r.attend)
                 for r in warehouse.attendance_counts(st, sb, ex).collect())
    assert got == [(1, "art", 1), (1, "math", 2), (2, "art", 0), (2, "math", 0)]


def test_kv_fixture(spark):
    sep = "\u0001"
    lines = [f"12{sep}val_12", f"0{sep}val_0", f"4{sep}val_4", f"0{sep}val_0", "", "7",
             f"x{sep}val_x", f"5{sep}"]
    kv = warehouse.parse_kv(spark.createDataFrame([(l,) for l in lines], "line string"))
    rows = [tuple(r) for r in kv.collect()]
    assert rows == [(12, "val_12"), (0, "val_0"), (4, "val_4"), (0, "val_0"), (None, None),
                    (7, None), (None, "val_x"), (5, "")]
    from eventide.functions.payload import format_record
    small = kv.where("key < 10").orderBy("key").select(
        format_record("Key: %s, Value: %s", F.col("key"), F.col("value")).alias("r"))
    assert [r.r for r in small.collect()][:3] == ["Key: 0, Value: val_0",
                                                  "Key: 0, Value: val_0",
                                                  "Key: 4, Value: val_4"]


def test_lineage_fixture(spark):
    # Made-up statements covering the supported and unsupported shapes.
    stmts = [
        (1, "SELECT depot, sum(kilos) FROM parcels JOIN routes USING (route) "
            "JOIN depots ON routes.ends_at = depots.code WHERE kilos > 5 GROUP BY depot"),
        (2, "WITH t AS (SELECT * FROM Ods.Src) INSERT OVERWRITE TABLE dw.dst "
            "PARTITION (dt='x') SELECT * FROM t JOIN dim -- FROM hidden\n"),
        (3, "SELECT extract(day FROM ts) FROM a"),
        (4, "SELECT * FROM a, b"),
        (5, "SELECT * FROM `a`"),
        (6, "SELECT 'JOIN z' /* FROM y */ FROM x WHERE c IN (SELECT c FROM x)"),
        (7, None),
        (8, "insert into t select * from t"),
    ]
    df = spark.createDataFrame(stmts, "query_id long, sql string")
    got = sorted((r.query_id, r.direction, r.table_name or "")
                 for r in table_lineage(df).collect())
    assert got == [(1, "input", "depots"), (1, "input", "parcels"),
                   (1, "input", "routes"),
                   (2, "input", "dim"), (2, "input", "ods.src"), (2, "output", "dw.dst"),
                   (3, "unsupported", ""), (4, "unsupported", ""), (5, "unsupported", ""),
                   (6, "input", "x"), (8, "input", "t"), (8, "output", "t")]
    usage = {r.table_name: (r.readers, r.writers) for r in table_usage(table_lineage(df)).collect()}
    assert usage["t"] == (1, 1) and usage["x"] == (1, 0)


def test_lineage_of_deeply_nested_statements(spark):
    # Made-up statements with a derived table nested 30 levels deep.
    deep = "(SELECT * FROM " * 30 + "a" + ")" * 30
    stmts = [(1, f"SELECT * FROM {deep}"), (2, f"SELECT * FROM {deep} q, t"),
             (3, f"SELECT * FROM {deep.replace('FROM a', 'FROM a WHERE extract(day FROM ts) = 1')}"),
             (4, f"SELECT f(extract(day FROM {deep})) FROM b"), (5, ") SELECT (1 FROM c")]
    df = spark.createDataFrame(stmts, "query_id long, sql string")
    got = sorted((r.query_id, r.direction, r.table_name) for r in table_lineage(df).collect())
    assert got == [(1, "input", "a"), (2, "unsupported", None), (3, "unsupported", None),
                   (4, "unsupported", None), (5, "input", "c")]


def test_utc_text_ignores_session_zone(spark):
    from eventide.functions.times import epoch_ms_to_utc_text
    # 2026-03-08 02:04:59.999 UTC: a wall clock that does not exist in New York that night.
    ms = 1772935499999
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = (spark.createDataFrame([(ms,), (0,), (-1,)], "ms long")
                    .select(epoch_ms_to_utc_text(F.col("ms")).alias("t")).collect())
            assert [r.t for r in rows] == ["2026-03-08 02:04:59.999", "1970-01-01 00:00:00.000",
                                           "1969-12-31 23:59:59.999"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
