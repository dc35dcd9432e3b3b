"""Credit to channels by what their removal would cost.

Customer paths form a Markov chain over channels. A channel's removal effect is the part of the
chance of an order that would be lost if every step into the channel led nowhere. Those lost
chances are the ones of paths that visit the channel, so all effects follow from one inverse of
the chain's matrix instead of one solution per channel.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.sources.storage import stored

#: The matrix of so many channels takes 72 MB.
MAX_CHANNELS = 3000
EFFECTS = "channel_label string, removal_effect double, attributed_orders double, attributed_revenue double"


def effects(moves: np.ndarray, starts: np.ndarray, won: np.ndarray, lost: np.ndarray) -> np.ndarray:
    """The removal effect of each channel from counts of steps.

    ``moves[a, b]`` counts the steps from channel a to b, ``starts`` the paths that begin with
    each channel, ``won`` and ``lost`` those that end after it.
    """
    result = np.zeros(len(starts))
    wins = won > 0
    while (more := wins | (moves[:, wins] > 0).any(axis=1)).sum() > wins.sum():
        wins = more
    if not wins.any():
        return result
    # Staying on a channel changes no chance, so the diagonal holds only the steps that leave it.
    others = moves - np.diag(np.diag(moves))
    leaving = others.sum(axis=1) + won + lost
    inverse = np.linalg.inv(np.diag(leaving[wins]) - others[np.ix_(wins, wins)])
    chance = inverse @ won[wins]
    visited = (starts[wins] @ inverse) / np.diag(inverse)
    result[wins] = visited * chance / (starts[wins] @ chance)
    return result


def removal_effects(steps: DataFrame, max_channels: int = MAX_CHANNELS) -> DataFrame:
    """Each channel of ``steps`` (see ``journeys.path_steps``) with its effect and its share of won orders.

    The steps are already summed by pairs of channels; more than ``max_channels`` channels raise
    ``ValueError`` before any step leaves the executors. Without won orders all values are 0.
    """
    steps = stored(steps, "channel-steps")
    names = steps.where("step_to IS NOT NULL").select("step_to").distinct().limit(max_channels + 1).collect()
    if len(names) > max_channels:
        raise ValueError(f"more than {max_channels} channel labels; map them to fewer channels first")
    labels = sorted(name[0] for name in names)
    at = {label: place for place, label in enumerate(labels)}
    moves = np.zeros((len(labels), len(labels)))
    starts, won, lost = np.zeros((3, len(labels)))
    revenue = 0.0
    for step in steps.toLocalIterator():
        if step["step_from"] is None:
            starts[at[step["step_to"]]] = step["steps"]
        elif step["step_to"] is not None:
            moves[at[step["step_from"]], at[step["step_to"]]] = step["steps"]
        elif step["won"]:
            won[at[step["step_from"]]] = step["steps"]
            revenue += step["revenue"]
        else:
            lost[at[step["step_from"]]] = step["steps"]
    effect = effects(moves, starts, won, lost)
    share = effect / (effect.sum() or 1.0)
    columns = effect, share * won.sum(), share * revenue
    rows = [(label, *map(float, values)) for label, *values in zip(labels, *columns, strict=True)]
    return steps.sparkSession.createDataFrame(rows, EFFECTS)
