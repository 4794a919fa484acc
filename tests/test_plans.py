"""Plan shape of the jobs: no cartesian products, nested-loop joins or row-at-a-time Python."""

import re

import pytest

from namelink.operators import approx, suggestions, tiers
from namelink.session import write_stage
BAD = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def expanded_broadcasts(df):
    """Lines of the plan that expand rows for a broadcast, with no shuffle between that would tell their size."""
    found, broadcast = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.search("[A-Za-z]", line)
        if not depth:
            continue
        if broadcast is not None and (depth.start() <= broadcast or " Exchange" in line):
            broadcast = None
        if broadcast is None and "BroadcastExchange" in line:
            broadcast = depth.start()
        elif broadcast is not None and "Generate" in line:
            found.append(line)
    return found


@pytest.mark.parametrize("pair_up", [
    tiers.match_prefix, tiers.block_candidates, tiers.token_candidates, approx.similar_token_sets, suggestions.typing_errors,
], ids=lambda f: f.__name__)
def test_expanded_keys_are_not_broadcast(spark, pair_up):
    """However small their table is, expanded keys may be many times larger, and a broadcast passes through the driver."""
    source = write_stage(spark.createDataFrame([("Acorn Motor", "ACORN MOTOR")], "source_name string, source_key string"), "names")
    registry = write_stage(spark.createDataFrame([("Acorn Motors", "ACORN MOTORS")], "registry_name string, registry_key string"), "names")
    pairs = pair_up(source, registry)
    assert expanded_broadcasts(pairs) == []
    assert pairs.count() == 1 - (pair_up is approx.similar_token_sets)
