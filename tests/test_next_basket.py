"""Next-basket prediction: fitted preparation, saved models, written predictions and the backtest."""

import datetime as dt
import itertools

import numpy as np
import pytest

from tidemark.plans import baskets


@pytest.fixture(scope="module")
def log(spark):
    """Made-up orders: everyone buys item 1 each time and never buys an earlier item from 10 up again."""
    rows = [(user, dt.datetime(2024, 1, 1) + dt.timedelta(days=7 * k, hours=user % 24), item)
            for user in range(60) for k in range(4 + user % 10) for item in (1, 10 + k)]
    # One heavy buyer, who is left out of the training rows.
    rows += [(99, dt.datetime(2024, 1, 1) + dt.timedelta(days=k), item) for k in range(9) for item in range(20)]
    return spark.createDataFrame(rows, "user_id long, order_completed_at timestamp, cart long").cache()


def test_lambda_is_found_beyond_the_first_grid(spark):
    # With a share p of ones among zeros, the likelihood is greatest at -1 / (p ln 2).
    df = spark.createDataFrame([(i, int(i < 10)) for i in range(500)], "k long, x int")
    found = baskets.fit_power_transform(df, ["x"]).first()
    assert found["lambda"] == pytest.approx(-50 / np.log(2), abs=0.01)


def test_items_bought_together_match_all_pairs(log):
    orders = {}
    for user, time, item in log.collect():
        orders.setdefault((user, time), set()).add(item)
    found = {(r.item_a, r.item_b): r for r in baskets.items_bought_together(log.unionByName(log.limit(9))).collect()}
    together = {}
    for items in orders.values():
        for pair in itertools.combinations(sorted(items), 2):
            together[pair] = together.get(pair, 0) + 1
    assert {k: r.orders for k, r in found.items()} == together
    uses = lambda item: sum(item in items for items in orders.values())
    for (a, b), r in list(found.items())[::20]:
        assert r[3:] == pytest.approx((r.orders / len(orders), r.orders / uses(a), r.orders / uses(b),
                                       r.orders * len(orders) / (uses(a) * uses(b))))
