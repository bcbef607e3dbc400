"""Check that URLs are filtered by the rules in effect at fetch time. All test data is synthetic."""

from datetime import datetime, timedelta
from random import Random

from pyspark.sql import functions as F

from playmart.llm.url_filter import apply_url_blocklist
from tests.comparing import assert_same_rows
from tests.llm.samples import make_df

CAPTURE_SCHEMA = "url string, fetched_at timestamp_ntz"
FILTER_RULE_SCHEMA = (
    "pattern string, action string, effective_at timestamp_ntz, category string"
)


def make_january_datetime(day):
    return datetime(2024, 1, day)


def test_url_matching_and_rule_precedence(spark):
    rules = [
        ("Bad.example", "block", make_january_datetime(10), "spam"),
        ("bad.example.", "remove", make_january_datetime(20), None),
        ("bad.example", "block", make_january_datetime(25), "again"),
        ("ok.bad.example", "allow", make_january_datetime(12), "cleared"),
        ("http://site.example/Forum/", "block", None, "forum"),
        ("tie.example", "allow", make_january_datetime(1), "z"),
        ("tie.example", "block", make_january_datetime(1), "a"),
        ("tie.example", "block", make_january_datetime(1), "a"),
        (None, "block", make_january_datetime(1), "no pattern"),
        ("", "block", None, None),
    ]
    cases = [
        (
            "http://bad.example/",
            make_january_datetime(10) - timedelta(microseconds=1),
            False,
            None,
        ),
        (
            "HTTPS://me:pw@www.BAD.example.:8080/x?y#z",
            make_january_datetime(10),
            True,
            "spam",
        ),
        ("http://bad.example", make_january_datetime(20), False, None),
        ("http://bad.example", datetime.max, True, "again"),
        ("http://bad.example", None, True, "again"),
        ("http://bad.example", None, True, "again"),
        ("http://ok.bad.example", make_january_datetime(11), True, "spam"),
        ("http://ok.bad.example", make_january_datetime(12), False, "cleared"),
        (
            "http://notbad.example/bad.example?to=a@bad.example",
            make_january_datetime(15),
            False,
            None,
        ),
        ("http://bad.example.org", make_january_datetime(15), False, None),
        ("site.example/Forum?page=2", datetime(1700, 1, 1), True, "forum"),
        (
            "http://" + "a." * 5000 + "site.example/Forum" + "/b" * 5000,
            make_january_datetime(1),
            True,
            "forum",
        ),
        ("http://site.example/Forums", make_january_datetime(1), False, None),
        ("http://tie.example", make_january_datetime(1), True, "a"),
        (None, make_january_datetime(15), False, None),
        ("", None, False, None),
    ]
    captures_df = make_df(spark, CAPTURE_SCHEMA, cases).withColumns(
        {"capture": F.lit(1), "blocked": F.lit(2)}
    )
    result_df = apply_url_blocklist(
        captures_df, make_df(spark, FILTER_RULE_SCHEMA, rules)
    )
    assert_same_rows(
        result_df.select("url", "fetched_at", "blocked", "category"), cases
    )


def test_long_rule_history_matches_sequential_replay(spark, without_broadcasts):
    rng = Random(1)
    patterns = ["a.example", "a.example/x", "b.a.example"]

    def generate_timestamp():
        seconds = rng.uniform(-1, 1) * 9 ** rng.randrange(9)
        return datetime(1970, 1, 1) + timedelta(seconds=seconds)

    actions = ["block", "allow", "remove", "remove"]
    rules = [
        (rng.choice(patterns), rng.choice(actions), generate_timestamp())
        for _ in range(300)
    ]
    timestamps = [generate_timestamp() for _ in range(300)] + [ts for *_, ts in rules]

    def replay_rules(as_of):
        state = {
            p: action
            for p, action, effective_at in sorted(rules, key=lambda rule: rule[2])
            if effective_at <= as_of
        }
        pattern = max((p for p in state if state[p] != "remove"), default=None)
        return as_of, state.get(pattern) == "block", pattern

    captures_df = make_df(
        spark, CAPTURE_SCHEMA, [("http://b.a.example/x/y", ts) for ts in timestamps]
    )
    result_df = apply_url_blocklist(
        captures_df, make_df(spark, FILTER_RULE_SCHEMA, rules)
    )
    assert_same_rows(
        result_df.select("fetched_at", "blocked", "pattern"),
        map(replay_rules, timestamps),
    )


def test_treats_dates_as_utc_when_compared_with_timezone_aware_timestamps(spark):
    rule = ("a.example", "block", make_january_datetime(2).date(), None)
    rules_df = make_df(
        spark, FILTER_RULE_SCHEMA.replace("timestamp_ntz", "date"), [rule]
    )
    timestamps_sql = "timestamp'2024-01-01 23:59:59Z', timestamp'2024-01-02 00:00:00Z'"
    captures_df = spark.sql(
        f"SELECT 'http://a.example' url, explode(array({timestamps_sql})) fetched_at"
    )
    result_df = apply_url_blocklist(captures_df, rules_df).orderBy("fetched_at")
    assert [row.blocked for row in result_df.collect()] == [False, True]


def test_empty_tables(spark):
    captures_df = make_df(
        spark, CAPTURE_SCHEMA, [("http://a.example", make_january_datetime(1))]
    )
    rules_df = make_df(spark, FILTER_RULE_SCHEMA, [("a.example", "block", None, None)])
    assert apply_url_blocklist(captures_df, rules_df.limit(0)).select(
        "blocked"
    ).collect() == [(False,)]
    assert apply_url_blocklist(captures_df.limit(0), rules_df).collect() == []
