"""Property tests: random small loads against a sequential model."""

from __future__ import annotations

import math
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changeflow.model import FeedSpec, schema_of
from changeflow.operators import replay as R

FEED = FeedSpec("p", schema_of("id string, v double, s string"))
OTHER = FeedSpec("q", schema_of("id string, t string"))
ROW = "load_no long, id string, v double, s string, group_id string, event_id string"

keys = st.sampled_from(["a", "b", "c", " a", "A", None])
values = st.sampled_from([None, 0.0, -0.0, 1.0, float("nan")])
texts = st.sampled_from([None, "x", "y"])
load = st.lists(st.tuples(keys, values, texts), max_size=6)
loads = st.lists(load, min_size=1, max_size=4)
prior = st.dictionaries(st.sampled_from(["a", "b", "c"]), st.tuples(values, texts), max_size=3)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


def norm(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else (0.0 if v == 0 and isinstance(v, float) else v)


def model(all_loads, start):
    state = {k: v for k, v in start.items()}
    nulls, counts = [], Counter()
    for n, rows in enumerate(all_loads, start=1):
        seen = Counter(r[0] for r in rows if r[0] is not None)
        for key, v, s in rows:
            if key is not None and seen[key] > 1:
                counts[(n, "rejected")] += 1
            elif key is None:
                nulls.append((v, s))
                counts[(n, "insert")] += 1
            elif key not in state:
                state[key] = (v, s)
                counts[(n, "insert")] += 1
            elif not (same(v, state[key][0]) and same(s, state[key][1])):
                state[key] = (v, s)
                counts[(n, "update")] += 1
            else:
                counts[(n, "unchanged")] += 1
    return state, nulls, counts


def frame(spark, all_loads):
    rows = [(n, k, v, s, f"g{n}", f"e{n}.{i}") for n, load_rows in enumerate(all_loads, start=1)
            for i, (k, v, s) in enumerate(load_rows)]
    return spark.createDataFrame(rows, ROW)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(all_loads=loads, start=prior)
def test_replay_matches_sequential_model(spark, all_loads, start):
    prior_df = spark.createDataFrame([(k, v, s, "g0", f"p{k}") for k, (v, s) in start.items()],
                                     "id string, v double, s string, group_id string, event_id string")
    classified = R.classify_loads(frame(spark, all_loads), prior_df, FEED)
    state, nulls, counts = model(all_loads, start)
    got = Counter()
    for r in classified.accepted.collect():
        got[(r.load_no, r._action)] += 1
    for r in classified.rejected.collect():
        got[(r.load_no, "rejected")] += 1
    assert +got == +counts
    snapshot = R.next_snapshot(prior_df, R.change_feed(classified.accepted, FEED), FEED).collect()
    expected = Counter((k, norm(v), s) for k, (v, s) in state.items()) + Counter((None, norm(v), s) for v, s in nulls)
    assert Counter((r.id, norm(r.v), r.s) for r in snapshot) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=loads, second=st.lists(st.lists(st.tuples(keys, texts), max_size=5), min_size=1, max_size=3),
       entity_first=st.booleans())
def test_master_from_empty_is_outer_join_of_staging(spark, first, second, entity_first):
    """Folding both feeds into an empty master gives the full outer join of the final stagings."""
    p_loads = {2 * i + (0 if entity_first else 1): rows for i, rows in enumerate(first)}
    q_loads = {2 * i + (1 if entity_first else 0): rows for i, rows in enumerate(second)}
    p_rows = [(n, k, v, s, f"g{n}", f"e{n}.{i}") for n, rows in p_loads.items() for i, (k, v, s) in enumerate(rows)]
    q_rows = [(n, k, t, f"g{n}", f"e{n}.{i}") for n, rows in q_loads.items() for i, (k, t) in enumerate(rows)]
    staged, finals = {}, {}
    for feed, rows, ddl in ((FEED, p_rows, ROW),
                            (OTHER, q_rows, "load_no long, id string, t string, group_id string, event_id string")):
        classified = R.classify_loads(spark.createDataFrame(rows, ddl), None, feed)
        staged[feed] = R.change_feed(classified.accepted, feed, with_preimages=False)
        finals[feed] = R.latest_per_key(staged[feed], feed).where("id IS NOT NULL")
    master = spark.createDataFrame([], "id string, v double, s string, t string, group_id string, event_id string")
    folded = R.fold_into_master(master, staged).master.where("id IS NOT NULL").select("id", "v", "s", "t")
    joined = finals[FEED].select("id", "v", "s").join(finals[OTHER].select("id", "t"), "id", "full_outer")
    assert Counter((r.id, norm(r.v), r.s, r.t) for r in folded.collect()) == \
        Counter((r.id, norm(r.v), r.s, r.t) for r in joined.collect())


FIELD = st.one_of(
    st.sampled_from(["", "1", "-2", "41.5", "abc", "true", "FALSE", "yes", "2020-01-02", "2020-01-02 03:04:05",
                     "2020-01-02T03:04:05Z", "01/02/2020", "NaN", " 7"]),
    st.text(alphabet='ab ,"', max_size=5).map(lambda t: '"' + t.replace('"', '""') + '"'),
)
LINE = st.lists(FIELD, min_size=1, max_size=9).map(",".join).filter(lambda s: s.strip() != "")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(LINE, min_size=1, max_size=8))
def test_file_reader_and_line_parser_agree(spark, tmp_path_factory, lines):
    # made-up CSV lines for the test, many deliberately malformed
    from changeflow.model import ENTITY_FEED
    from changeflow.sources import csv

    folder = tmp_path_factory.mktemp("csv")
    (folder / "emp_x.csv").write_text("h\n" + "".join(line + "\n" for line in lines), encoding="utf-8")
    from_file = csv.read_typed(spark, str(folder), ENTITY_FEED).drop("file_name")
    table = spark.createDataFrame([("emp_x.csv", 1, "h")] + [("emp_x.csv", i + 2, line) for i, line in enumerate(lines)],
                                  "file_name string, line_no int, line string")
    from_lines = csv.parse_lines(table, ENTITY_FEED).drop("file_name", "line_no")
    assert Counter(map(lambda r: tuple(norm(v) for v in r), from_file.collect())) == \
        Counter(map(lambda r: tuple(norm(v) for v in r), from_lines.collect()))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=st.dictionaries(st.sampled_from(["a", "b", "c", "d"]), st.tuples(values, texts), max_size=4),
       null_targets=st.integers(min_value=0, max_value=2),
       source=load)
def test_single_load_upsert_matches_model(spark, target, null_targets, source):
    from changeflow.operators import merge as M
    from changeflow.operators.quarantine import split_repeated

    stored = "id string, v double, s string, group_id string, event_id string"
    tgt_rows = [(k, v, s, "g0", f"t{k}") for k, (v, s) in target.items()] + \
        [(None, 1.0, "n", "g0", f"tn{i}") for i in range(null_targets)]
    tgt = spark.createDataFrame(tgt_rows, stored)
    src = spark.createDataFrame([(k, v, s, "g1", f"s{i}") for i, (k, v, s) in enumerate(source)], stored)
    accepted, rejected = split_repeated(src, "id", load_col=None)
    joined = M.match_source(tgt, accepted, "id", FEED.value_columns)
    after = M.apply_classified(tgt, joined, "id", tgt.columns)

    state, nulls, counts = model([source], target)
    expected = Counter((k, norm(v), s) for k, (v, s) in state.items()) + Counter((None, norm(v), s) for v, s in nulls)
    expected += Counter({(None, 1.0, "n"): null_targets}) if null_targets else Counter()
    assert Counter((r.id, norm(r.v), r.s) for r in after.collect()) == expected
    got = {r.action: r.n for r in M.action_counts(joined, tgt, rejected).collect()}
    matched = sum(1 for k, _, _ in source if k is not None and k in target and Counter(x[0] for x in source)[k] == 1)
    want = {a: counts[(1, a)] for a in ("insert", "update", "unchanged", "rejected") if counts[(1, a)]}
    if len(tgt_rows) - matched:
        want["retained"] = len(tgt_rows) - matched
    assert got == want
