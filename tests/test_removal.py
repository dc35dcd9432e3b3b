"""Removal effects against chains solved once per channel, and against a chain worked by hand."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest

from creditflow.operators import removal
from creditflow.plans import expected_sql, report_jobs
from tests.conftest import data_root, duck


def count_steps(paths: Counter) -> dict[tuple, Counter]:
    steps = defaultdict(Counter)
    for (labels, won), times in paths.items():
        states = [("start",), *[("at", label) for label in labels], ("won",) if won else ("lost",)]
        for step, count in Counter(zip(states, states[1:])).items():
            steps[step[0]][step[1]] += count * times
    return steps


def chance_of_order(steps: dict[tuple, Counter], removed=None) -> float:
    """The chance to reach an order from the start when steps into ``removed`` are lost."""
    place = {state: i for i, state in enumerate(sorted(steps))}
    matrix, goal = np.eye(len(place)), np.zeros(len(place))
    for a, out in steps.items():
        for b, times in out.items():
            if b == ("won",):
                goal[place[a]] += times / out.total()
            elif b != ("lost",) and b != ("at", removed):
                matrix[place[a], place[b]] -= times / out.total()
    return np.linalg.solve(matrix, goal)[place[("start",)]]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_effects_match_chains_solved_for_each_channel(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    tables = duck(data_dir)
    journeys = tables.execute(
        f"""SELECT list(channel_label ORDER BY session_datetime, session_id), any_value(o.conversion) = 1,
            any_value(revenue), any_value(o.user_id)
        FROM ({expected_sql.CUSTOMER_JOURNEYS}) JOIN ({expected_sql.CONVERSIONS_TYPED}) o ON conv_id = conversion_id
        GROUP BY conversion_id"""
    ).fetchall()
    visitors = tables.execute(
        f"""SELECT user_id, list(channel_name ORDER BY session_datetime, session_id)
        FROM ({expected_sql.SESSIONS_TYPED}) GROUP BY user_id"""
    ).fetchall()
    buyers = {user for *_, user in journeys}
    paths = Counter((tuple(labels), won) for labels, won, *_ in journeys)
    paths.update((tuple(labels), False) for user, labels in visitors if user not in buyers)
    orders = sum(won for _, won, *_ in journeys)
    revenue = sum(paid or 0 for _, won, paid, _ in journeys if won)
    steps = count_steps(paths)
    whole = chance_of_order(steps)
    want = {state[1]: 1 - chance_of_order(steps, state[1]) / whole for state in steps if state != ("start",)}
    rows = {row[0]: row[1:] for row in report_jobs.removal_effect_attribution(spark, data_dir).collect()}
    assert rows.keys() == want.keys() and orders > 0
    for label, effect in want.items():
        share = effect / sum(want.values())
        assert rows[label] == pytest.approx((effect, share * orders, share * revenue), abs=1e-6)


def steps_of(spark, rows):
    return spark.createDataFrame(rows, "step_from string, step_to string, won boolean, steps long, revenue double")


def test_a_chain_worked_by_hand(spark):
    # Made-up paths: a > won (10.0), a > b > won (30.0), b > lost, c > c > lost.
    rows = [(None, "a", False, 2, 0.0), (None, "b", False, 1, 0.0), (None, "c", False, 1, 0.0), ("a", "b", False, 1, 0.0)]
    rows += [("c", "c", False, 1, 0.0), ("a", None, True, 1, 10.0), ("b", None, True, 1, 30.0)]
    rows += [("b", None, False, 1, 0.0), ("c", None, False, 1, 0.0)]
    got = {row[0]: tuple(row[1:]) for row in removal.removal_effects(steps_of(spark, rows)).collect()}
    # W = 1/2 * 3/4 + 1/4 * 1/2 = 1/2; without a 1/8, without b 1/4.
    assert got["a"] == pytest.approx((3 / 4, 2 * 3 / 5, 40 * 3 / 5))
    assert got["b"] == pytest.approx((1 / 2, 2 * 2 / 5, 40 * 2 / 5))
    assert got["c"] == (0.0, 0.0, 0.0)


def test_without_won_orders_nothing_is_credited(spark):
    lost = steps_of(spark, [(None, "a", False, 3, 0.0), ("a", None, False, 3, 0.0)])
    assert [tuple(row) for row in removal.removal_effects(lost).collect()] == [("a", 0.0, 0.0, 0.0)]
    assert removal.removal_effects(lost.limit(0)).isEmpty()


def test_too_many_channels_are_refused(spark):
    with pytest.raises(ValueError, match="more than 1 channel"):
        removal.removal_effects(steps_of(spark, [(None, "a", False, 1, 0.0), (None, "b", False, 1, 0.0)]), max_channels=1)
