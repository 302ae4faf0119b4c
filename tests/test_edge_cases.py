"""Hand-built inputs for the rules that are easy to get wrong.

All names, ids and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesboard.functions.hashing import string_hash32
from salesboard.operators import delivery, metrics, rankings, totals, upsert
from salesboard.operators.traffic import rollout_assign
from salesboard.plans.storage import save_and_reload
from salesboard.sources import event_log, feeds, inbox, outbox

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
INBOX_DDL = "file_name string, modified_at timestamp, size_bytes long, content string"
POLL_DDL = "poll_id long, url string, polled_at timestamp, status int, body string"
SALES_DDL = "city string, salesman string, source string, amount decimal(18,6)"


def _inbox(spark, files):
    return spark.createDataFrame([(n, T0, len(c), c) for n, c in files], INBOX_DDL)


def _sales(spark, rows):
    return spark.createDataFrame([(c, s, src, Decimal(a)) for c, s, src, a in rows], SALES_DDL)


# Sales of one week through all readers: three outbox rows, two CSV lines, two
# JSON elements and two feed records. Jonas sells through two channels, which
# count apart, and one town is spelt in two ways.
WEEK_OUTBOX = [("o-71", "Évora", "Jonas", "310.20"), ("o-72", "Bergen", "Signe", "75.00"),
               ("o-73", "Bergen", "Jonas", "64.95")]
WEEK_CSV = ("id,town,seller,amount,time,source\n"
            "line-a,Evora,Tove,18.40,2026-02-10T08:30:00Z,FS\n"
            "line-b,Bergen,Jonas,290.00,2026-02-11T17:45:00Z,FS\n")
WEEK_JSON = ('[{"saleId":"part-x","city":"Ghent","salesman":"Tove","amount":205.55,"source":"FS"},'
             '{"saleId":"part-y","city":"Ghent","salesman":"Marit","amount":205.55,"source":"FS"}]')
WEEK_FEED = ('[{"saleId":"web-9","city":"Ghent","salesman":"Tove","amount":41,"source":"WS"},'
             '{"saleId":"web-8","city":"Turku","salesman":"Signe","amount":330.1,"source":"WS"}]')


def test_a_week_of_sales_through_the_readers(spark):
    src = spark.createDataFrame(
        [(i, c, s, Decimal(a), T0, "DB", False) for i, c, s, a in WEEK_OUTBOX],
        "sale_id string, city string, salesman string, amount decimal(12,2), event_time timestamp, "
        "source string, published boolean")
    files = _inbox(spark, [("week.csv", WEEK_CSV), ("week.json", WEEK_JSON)])
    polls = spark.createDataFrame([(1, "http://feed", T0, 200, WEEK_FEED)], POLL_DDL)
    cols = ["sale_id", "city", "salesman", "amount", "event_time", "source"]
    all_sales = (outbox.scan_source_sales(src)
                 .unionByName(inbox.scan_inbox_once(files).select(*cols))
                 .unionByName(feeds.dedup_api_sales(feeds.scan_api_sales(polls)).select(*cols)))
    assert all_sales.count() == 9
    winners = {r.city: (r.salesman, r.source, str(r.total_amount))
               for r in rankings.top_sales_per_city(totals.city_sales_totals(all_sales)).collect()}
    assert winners == {"Évora": ("Jonas", "DB", "310.20"), "Evora": ("Tove", "FS", "18.40"),
                       "Bergen": ("Jonas", "FS", "290.00"), "Ghent": ("Marit", "FS", "205.55"),
                       "Turku": ("Signe", "WS", "330.10")}
    best = rankings.top_salesman_country(totals.salesman_totals(all_sales)).first()
    assert (best.salesman, best.source, best.total_amount) == ("Jonas", "DB", Decimal("375.15"))


EDGE_CSV = ("saleId,city,salesman,amount,eventTime,source\n"
            " c1 , Lima , Eva , 10.50 ,t\n"
            "c2,Lima,Eva,5\n"
            "c3,Lima,Eva,5,\n"
            "c4,Lima,Eva,7,,POS\n"
            ",Lima,Ivo,1e2,t,\n"
            'c6,"Lima, PE",Eva,3,t\n'
            "c7,Lima,Eva,9,t\n")


def test_csv_stop_and_skip_modes(spark):
    files = _inbox(spark, [("edge.csv", EDGE_CSV)])
    stop = inbox.scan_csv_sales(files, "stop").orderBy("line_no").collect()
    assert [r.amount for r in stop] == [Decimal("10.5"), Decimal("7"), Decimal("100")]
    assert stop[0].sale_id == "c1" and stop[0].city == "Lima" and stop[0].source == "FS"
    assert stop[1].source == "POS"
    assert stop[2].sale_id.startswith("csv-gen-") and stop[2].salesman == "Ivo"
    skip = inbox.scan_csv_sales(files, "skip").orderBy("line_no").collect()
    assert [r.amount for r in skip] == [Decimal("10.5"), Decimal("7"), Decimal("100"), Decimal("9")]
    status = {r.line_no: r.status for r in inbox.csv_line_status(files).collect()}
    assert status == {1: "header", 2: "kept", 3: "short", 4: "short", 5: "kept", 6: "kept",
                      7: "bad_amount", 8: "after_stop"}


def test_csv_non_finite_amount_drops_only_its_line(spark):
    content = "h\na,X,Y,NaN,t\nb,X,Y,abc,t\nc,X,Y,2,t\n"
    status = {r.line_no: r.status for r in inbox.csv_line_status(_inbox(spark, [("n.csv", content)])).collect()}
    assert status == {1: "header", 2: "not_finite", 3: "bad_amount", 4: "after_stop"}


def test_generated_ids_are_stable(spark):
    files = _inbox(spark, [("edge.csv", EDGE_CSV), ("e.json", "[{}]")])
    first = sorted(r.sale_id for r in inbox.scan_inbox_once(files).collect())
    second = sorted(r.sale_id for r in inbox.scan_inbox_once(files).collect())
    assert first == second and len(set(first)) == len(first)


def test_json_roots_defaults_and_amounts(spark):
    files = _inbox(spark, [("obj.json", '{"saleId":"x"}'), ("bad.json", "[{"),
                           ("d.json", '[{}]'),
                           ("a.json", '[{"saleId":"s1","amount":"2.5"},{"saleId":"s2","amount":"abc"}]')])
    rows = {(r.file_name, r.elem_no): r for r in inbox.scan_json_sales(files).collect()}
    assert set(rows) == {("d.json", 0), ("a.json", 0), ("a.json", 1)}
    d = rows[("d.json", 0)]
    assert d.sale_id.startswith("json-gen-") and (d.city, d.salesman, d.source) == ("", "", "FS")
    assert d.amount == 0 and d.event_time == T0
    assert rows[("a.json", 0)].amount == Decimal("2.5") and rows[("a.json", 1)].amount == 0


def test_feed_gate_and_first_record_wins(spark):
    polls = spark.createDataFrame([
        (1, "u", T0, 500, '[{"saleId":"a"}]'),
        (2, "u", T0, 200, '{"saleId":"b"}'),
        (3, "u", T0, 200, '[{"saleId":"  "},{"saleId":"c","amount":1}]'),
        (4, "u", T0 + dt.timedelta(hours=1), 200, '[{"saleId":"c","amount":2}]'),
    ], POLL_DDL)
    out = feeds.dedup_api_sales(feeds.scan_api_sales(polls)).collect()
    assert [(r.sale_id, r.amount, r.source) for r in out] == [("c", Decimal("1"), "WS")]
    reasons = {r.reason: r.n for r in feeds.feed_rejects(polls).collect()}
    assert reasons == {"status": 1, "body": 1, "blank_id": 1}


def test_stream_decode_rejects(spark):
    good = '{"saleId":"k","city":"C","salesman":"S","amount":1.5,"eventTime":"2026-01-01T00:00:00Z","source":"DB"}'
    extra = '{"saleId":"k","city":"C","salesman":"S","amount":1,"channel":"app"}'
    log = spark.createDataFrame([(0, i, T0, "k", v) for i, v in enumerate(["{bad", "null", extra, good, "[1]", None])],
                                "log_partition int, log_offset long, log_time timestamp, key string, value string")
    reasons = {r.log_offset: r.reason for r in event_log.decode_rejects(log).collect()}
    assert reasons == {0: "not_json", 1: "null_value", 2: "unknown_field", 4: "not_object", 5: "null_value"}
    sale = event_log.decode_events(log).collect()
    assert len(sale) == 1 and sale[0].amount == Decimal("1.5")


def test_ties_rounding_refunds_and_pipes(spark):
    tie = _sales(spark, [("X", "Bo", "DB", "10"), ("X", "Al", "WS", "10"), ("X", "Al", "FS", "10")])
    assert rankings.top_sales_per_city(totals.city_sales_totals(tie)).first().source == "FS"
    small = _sales(spark, [("X", "A", "DB", "0.004"), ("X", "A", "DB", "0.004")])
    assert totals.city_sales_totals(small).first().total_amount == Decimal("0.01")
    refund = _sales(spark, [("X", "Al", "DB", "100"), ("X", "Bo", "DB", "80"), ("X", "Al", "DB", "-50")])
    top = rankings.top_sales_per_city(totals.city_sales_totals(refund)).first()
    assert (top.salesman, top.total_amount) == ("Bo", Decimal("80.00"))
    piped = _sales(spark, [("A|B", "S", "DB", "1")])
    assert totals.city_sales_totals(piped).first().city == "A|B"


def test_empty_leaderboards(spark):
    empty = spark.createDataFrame([], "city string, salesman string, source string, total_amount decimal(14,2)")
    assert rankings.serve_top_sales_per_city(empty).count() == 0
    country = rankings.top_salesman_country(empty.drop("city"))
    row = rankings.serve_top_salesman_country(spark, country).collect()
    assert [(r.salesman, r.source, r.totalAmount) for r in row] == [("", "", 0.0)]


def test_counter_reset_rate(spark):
    start = T0 - dt.timedelta(seconds=45)
    rows = [(start + dt.timedelta(seconds=15 * i), "c", '{job="j"}', v) for i, v in enumerate([10.0, 40.0, 5.0, 20.0])]
    samples = spark.createDataFrame(rows, "ts timestamp, name string, labels string, value double")
    rates = {r.t: r.rate for r in metrics.counter_rates(samples, 60).collect()}
    assert set(rates) == {T0}
    assert abs(rates[T0] - 50.0 / 45.0) < 1e-12


def test_backlog_of_501_pending_rows(spark):
    src = spark.createDataFrame(
        [(f"db-{i:04d}", "C", "S", Decimal("1.00"), T0 + dt.timedelta(seconds=i), "DB", False) for i in range(501)],
        "sale_id string, city string, salesman string, amount decimal(12,2), event_time timestamp, "
        "source string, published boolean")
    batch = outbox.poll_pending_batch(src)
    assert batch.count() == 500
    after = outbox.mark_published(src, batch.select("sale_id"))
    assert outbox.poll_pending_batch(after).select("sale_id").collect()[0].sale_id == "db-0500"
    again = outbox.mark_published(after, batch.select("sale_id"))
    assert sorted(after.collect()) == sorted(again.collect())


def test_late_event_counts(spark):
    old = '{"saleId":"o","city":"C","salesman":"S","amount":5,"eventTime":"2019-01-01T00:00:00Z","source":"DB"}'
    log = spark.createDataFrame([(0, 0, T0, "o", old)],
                                "log_partition int, log_offset long, log_time timestamp, key string, value string")
    assert totals.city_sales_totals(event_log.decode_events(log)).first().total_amount == Decimal("5.00")


def test_hash_vectors(spark):
    vectors = {"1": 49, "42": 1662, "user-1": 3458935471, "anonymous": 2199155821,
               "Évora nº 5": 1708889840, "a😀": 1866116}
    df = spark.createDataFrame([(k,) for k in vectors], "s string")
    got = {r.s: r.h for r in df.select("s", string_hash32(F.col("s")).alias("h")).collect()}
    assert got == vectors


def test_rollout_precedence(spark):
    # Made-up requests covering each rule of the assignment.
    rows = [(1, "/x", "u-1", "NEW", None, "10.0.0.1"),
            (2, "/x", "", "", "backend=new; userId=a%2Db", "10.0.0.2"),
            (3, "/x?userId=q+1&userId=z", None, None, "session=1", "10.0.0.3"),
            (4, "/x", None, None, "userId=a; userId=b", None),
            (5, "/x", None, None, None, None)]
    df = spark.createDataFrame(rows, "request_id long, url string, user_header string, target_header string, "
                                     "cookie string, remote_addr string")
    out = {r.request_id: r for r in rollout_assign(df, 25).collect()}
    assert out[1].subject == "u-1" and out[1].reason != "explicit override"
    assert (out[2].subject, out[2].target, out[2].reason) == ("a-b", "new", "explicit override")
    assert out[3].subject == "q 1"
    assert out[4].subject == "b"
    assert out[5].subject == "anonymous"


def test_replayed_batch_changes_nothing(spark, scratch):
    table = f"{scratch}/totals"
    first = spark.createDataFrame([("a", Decimal("1.00")), ("b", Decimal("2.00"))], "k string, total_amount decimal(14,2)")
    second = spark.createDataFrame([("a", Decimal("5.00"))], "k string, total_amount decimal(14,2)")
    upsert.write_batch(first, table, 0)
    upsert.write_batch(second, table, 1)
    once = sorted(upsert.current(spark, table, ["k"]).collect())
    upsert.write_batch(second, table, 1)
    assert sorted(upsert.current(spark, table, ["k"]).collect()) == once
    assert {r.k: r.total_amount for r in once} == {"a": Decimal("5.00"), "b": Decimal("2.00")}
    stored = save_and_reload(spark, first, f"{scratch}/copy")
    assert stored.count() == 2


def test_compacted_reads_equal_full_reads(spark, scratch):
    table = f"{scratch}/log"
    schema = "k string, v long, gone boolean"
    for b in range(6):
        rows = [(f"k{(b + i) % 4}", b * 10 + i, (b + i) % 5 == 0) for i in range(3)]
        upsert.write_batch(spark.createDataFrame(rows, schema), table, b)
        if b == 3:
            full = sorted(upsert.current(spark, table, ["k"], drop_deleted="gone").collect())
            upsert.compact(spark, table, ["k"], 3)
            upsert.compact(spark, table, ["k"], 3)
            assert sorted(upsert.current(spark, table, ["k"], drop_deleted="gone").collect()) == full
    latest = {}
    for b in range(6):
        for i in range(3):
            latest[f"k{(b + i) % 4}"] = (b * 10 + i, (b + i) % 5 == 0)
    expected = sorted((k, v) for k, (v, gone) in latest.items() if not gone)
    got = sorted((r.k, r.v) for r in upsert.current(spark, table, ["k"], drop_deleted="gone").collect())
    assert got == expected


def test_register_voters_gets_or_creates(spark):
    # Made-up sign-ins: one person through two providers, one unverified account.
    from salesboard.operators import votes
    ddl = ("login_id long, ts timestamp, auth_provider string, auth_provider_id string, email string, "
           "phone string, verified_identity string")
    first = spark.createDataFrame([(1, T0, "google", "g1", "a@x", None, "DOC-1"),
                                   (2, T0, "apple", "a1", None, None, None)], ddl)
    later = spark.createDataFrame([(3, T0 + dt.timedelta(days=1), "apple", "a1", None, None, "DOC-1"),
                                   (4, T0 + dt.timedelta(days=1), "google", "g2", None, None, "DOC-2")], ddl)
    users, people = votes.register_voters(first, None, None)
    users, people = votes.register_voters(later, users, people)
    again_users, again_people = votes.register_voters(later, users, people)
    assert users.count() == 3 and people.count() == 2
    assert sorted(again_users.collect()) == sorted(users.collect())
    assert sorted(again_people.collect()) == sorted(people.collect())
    assert "email" not in users.columns and "phone" not in people.columns
    resolved = {(r.auth_provider, r.auth_provider_id): r.voter_id
                for r in votes.resolve_voter_identity(first.unionByName(later)).collect()}
    assert resolved[("google", "g1")] == resolved[("apple", "a1")]
    assert set(r.voter_id for r in people.collect()) == {resolved[("google", "g1")], resolved[("google", "g2")]}


def test_couriers_on_the_edges_of_the_position_lifetime(spark):
    """Pings exactly at the window's ends count; one second outside does not,
    and a courier's position is its latest ping inside the window."""
    order_at = dt.datetime(2026, 3, 1, 10, 7, 30)
    ttl = dt.timedelta(seconds=delivery.POSITION_TTL_S)
    near, far = (-8.05, -34.89), (-8.15, -34.9)
    rows = [("o-1", None, "order_created", order_at, -8.05, -34.9)]

    def ping(courier, at, where):
        rows.append((None, courier, "courier_location", at, *where))

    ping("c1", order_at - ttl, near)
    ping("c2", order_at - ttl - dt.timedelta(seconds=1), near)
    ping("c3", order_at, near)
    ping("c4", order_at + dt.timedelta(seconds=1), near)
    for minute in (1, 3, 5):
        ping("c5", dt.datetime(2026, 3, 1, 10, minute), near)
    ping("c5", dt.datetime(2026, 3, 1, 10, 7), far)
    ping("c5", dt.datetime(2026, 3, 1, 10, 8), near)
    ping("c6", dt.datetime(2026, 3, 1, 10, 14), near)
    ping("c6", dt.datetime(2026, 3, 1, 9, 50), near)
    ping("c7", dt.datetime(2026, 3, 1, 9, 55), near)
    ping("c7", dt.datetime(2026, 3, 1, 10, 0), (-8.05, -34.905))
    ping("c8", order_at, far)
    events = spark.createDataFrame(
        [(i, "delivery", o, c, t, ts, lat, lon, None) for i, (o, c, t, ts, lat, lon) in enumerate(rows)],
        "event_id long, topic string, order_id string, courier_id string, event_type string, "
        "ts timestamp, lat double, lon double, amount double")
    got = delivery.couriers_within_radius(events).orderBy("rank").collect()
    assert [r.courier_id for r in got] == ["c7", "c1", "c3"]
    assert [r.rank for r in got] == [1, 2, 3]
    assert got[0].distance_km < 1.0 < got[1].distance_km
