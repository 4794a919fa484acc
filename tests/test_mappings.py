"""Manual mapping edits against a plain replay of the edit queue."""

import datetime as dt
import random

from namelink.operators import mappings as MP

COLS = MP.MAPPING_COLUMNS
MAP_SCHEMA = ("source_name string, registry_name string, address string, city string, state string, zip string, "
              "phone string, add_dt timestamp")
EDIT_SCHEMA = ("edit_id long, op string, source_name string, registry_name string, address string, city string, "
               "state string, zip string, phone string, edited_at timestamp")
T0 = dt.datetime(2024, 1, 1)


def replay(base, edits):
    """Apply edits one by one in (edited_at, edit_id) order, as a human would."""
    rows = [dict(zip(COLS, r)) for r in base]
    seen = set()
    queue = []
    for e in edits:
        if e[0] in seen:
            continue
        seen.add(e[0])
        op = (e[1] or "").strip().lower()
        if op in MP.OPS:
            queue.append((e[9], e[0], op, e))
    for _, _, op, e in sorted(queue, key=lambda x: (x[0], x[1])):
        name = e[2]
        if op == "insert":
            rows.append(dict(zip(COLS, (name, *e[3:9], e[9]))))
        elif op == "delete":
            rows = [r for r in rows if r["source_name"] != name]
        else:
            for r in rows:
                if r["source_name"] == name:
                    for f, v in zip(MP.EDIT_FIELDS, e[3:9]):
                        if v is not None:
                            r[f] = v
    return sorted((tuple(r[c] for c in COLS) for r in rows), key=_order)


def _order(row):
    return tuple((v is None, str(v)) for v in row)


def as_rows(df):
    return sorted((tuple(r[c] for c in COLS) for r in df.collect()), key=_order)


def test_insert_update_delete_round_trip(spark):
    base = [("A", "Acorn", "1 Main", "Quincy", "MA", "02169", "555", T0),
            ("B", "Beacon", "2 Main", "Quincy", "MA", "02169", "556", T0)]
    cur = spark.createDataFrame(base, MAP_SCHEMA)
    t1, t2, t3 = T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=3)
    ins = spark.createDataFrame([(1, "insert", "C", "Cedar", "3 Main", "Quincy", "MA", "02169", "557", t1)],
                                EDIT_SCHEMA)
    after_insert = MP.insert_mappings(cur, ins)
    added = [r for r in after_insert.collect() if r["source_name"] == "C"]
    assert len(added) == 1 and added[0]["add_dt"] == t1
    upd = spark.createDataFrame([(2, "update", "C", None, None, None, None, None, "999", t2),
                                 (3, "update", "Nobody", "X", None, None, None, None, None, t2)], EDIT_SCHEMA)
    after_update = MP.update_mappings(after_insert, upd)
    changed = {r["source_name"]: r for r in after_update.collect()}
    assert changed["C"]["phone"] == "999" and changed["C"]["registry_name"] == "Cedar"
    assert as_rows(after_update.where("source_name <> 'C'")) == as_rows(cur)
    dele = spark.createDataFrame([(4, "delete", "C", None, None, None, None, None, None, t3),
                                  (5, "delete", "Nobody", None, None, None, None, None, None, t3)], EDIT_SCHEMA)
    assert as_rows(MP.delete_mappings(after_update, dele)) == as_rows(cur)


def test_apply_edits_equals_replay(spark):
    rng = random.Random(3)
    names = ["A", "B", "C", "D"]
    base = [(n, f"reg {n}", f"{i} Main", "Quincy", "MA", "02169", "555", T0) for i, n in enumerate(names[:3])]
    base.append(base[0])
    edits = []
    for i in range(80):
        op = rng.choice(["insert", "update", "delete", " Update", "INSERT ", "merge", None])
        name = rng.choice(names)
        vals = [rng.choice([None, f"v{i}"]) for _ in range(6)]
        at = T0 + dt.timedelta(hours=rng.randint(0, 20))
        edits.append((1000 + i, op, name, *vals, at))
    edits += edits[:10]
    cur = spark.createDataFrame(base, MAP_SCHEMA)
    ed = spark.createDataFrame(edits, EDIT_SCHEMA)
    queue = MP.prepare_edits(ed)
    assert as_rows(MP.apply_edits(cur, queue.valid)) == replay(base, edits)
    bad = {r["op"] for r in queue.quarantine.collect()}
    assert bad <= {"merge", None}


def test_each_run_of_edits_makes_a_new_version(spark, small):
    from namelink.plans import edit_jobs
    from namelink.session import output_root
    from namelink.sources.sinks import list_versions

    first = edit_jobs.apply_mapping_edits(spark, small)
    rows = first.count()
    before = list_versions(spark, f"{output_root(spark)}/manual_mappings")
    edit_jobs.apply_mapping_edits(spark, small)
    assert list_versions(spark, f"{output_root(spark)}/manual_mappings") == [*before, before[-1] + 1]
    assert first.count() == rows
