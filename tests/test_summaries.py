"""Stored visitor summaries against exact counts, and pseudonyms that keep prefixes."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from ripplekit.functions.pseudonyms import pseudonym, register_pseudonym
from ripplekit.plans import visitors, weblog
from tests.tables import BASE, base_ms, write_tables


@pytest.fixture(scope="module")
def exact():
    """Made-up views of many users over 30 hours; one hour has none."""
    rng, lines, users = random.Random(1), [], defaultdict(set)
    for hour in (*range(10), *range(11, 30)):
        for _ in range(1_500):
            user = rng.randrange(600 * (hour % 3), 600 * (hour % 3) + 1_800)
            users[hour].add(user)
            lines.append((len(lines), f"{user},1,1,pv,{base_ms() // 1000 + 3600 * hour + rng.randrange(3600)}"))
    return write_tables(behaviour_lines=lines), users


def near(found, wanted, of=None):
    return abs(found - wanted) <= 0.05 * (of or wanted)


def test_rolling_visitors(spark, exact):
    folder, users = exact
    found = {round((r.window_start.replace(tzinfo=BASE.tzinfo) - BASE) / timedelta(hours=1)): r
             for r in visitors.rolling_visitors(spark, folder).collect()}
    assert set(found) == set(users)
    for hour, row in found.items():
        day = set().union(*(users.get(h, set()) for h in range(hour - 23, hour + 1)))
        following = users.get(hour + 1, set())
        assert near(row.visitors, len(users[hour])) and near(row.day_visitors, len(day))
        assert near(row.returning_visitors, len(users[hour] & following), len(users[hour] | following))


def test_any_span_from_the_stored_summaries(spark, exact, tmp_path):
    folder, users = exact
    visitors.store_hourly_visitors(spark, folder, f"{tmp_path}/hours")
    stored = spark.read.parquet(f"{tmp_path}/hours")
    wanted = len(users[3] | users[4] | users[5])
    assert near(visitors.visitors_between(stored, BASE + timedelta(hours=3), BASE + timedelta(hours=6)), wanted)
    assert visitors.visitors_between(stored, BASE + timedelta(hours=10), BASE + timedelta(hours=11)) == 0


def agreeing_bits(a, b):
    x, y = (int.from_bytes(map(int, v.split(".")), "big") for v in (a, b))
    return 32 - (x ^ y).bit_length()


def test_pseudonyms_keep_exactly_the_shared_prefix():
    rng, key = random.Random(2), b"made up for the test"
    addresses = ["0.0.0.0", "255.255.255.255"]
    for _ in range(60):
        base = int.from_bytes(map(int, rng.choice(addresses).split(".")), "big") ^ 1 << rng.randrange(32)
        addresses.append(".".join(map(str, base.to_bytes(4, "big"))))
    for a in addresses:
        for b in addresses:
            assert agreeing_bits(pseudonym(a, key), pseudonym(b, key)) == agreeing_bits(a, b)
    assert [pseudonym(a, key) for a in addresses] != [pseudonym(a, b"another") for a in addresses]
    for text in ("", "1.2.3", "01.2.3.4", "1.2.3.256", "1.2.3.4 ", "1.2.3.4\n", "١.2.3.4"):
        assert pseudonym(text, key) is None


def test_pseudonymous_log(spark, data_root):
    folder = f"{data_root}/odd"
    found = weblog.pseudonymous_log(spark, folder, "made up for the test")
    assert found.columns == ["seq", "client", "ts", "method", "url"]
    own = {r.seq: r for r in weblog.ingest_access_log(spark, folder).collect()}
    rows = found.collect()
    assert {r.seq for r in rows} == set(own) and len({(own[r.seq].ip, r.client) for r in rows}) == len({own[r.seq].ip for r in rows})
    register_pseudonym(spark, "made up for the test")
    assert spark.sql("SELECT pseudonym(ip) FROM VALUES (NULL), ('x') AS t(ip)").collect() == [(None,), (None,)]
