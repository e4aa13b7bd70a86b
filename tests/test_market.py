"""Market positions against comparing every scenario with every product. All terms are made up."""

from __future__ import annotations

import random
from decimal import Decimal

from annuflow.operators.market import market_position


def test_market_position_equals_pairwise_comparison(spark):
    dice = random.Random(6)
    products = [(f"p{i}", dice.choice([Decimal(0), Decimal(5), Decimal("7.5"), None]), Decimal(dice.randint(0, 9)), Decimal(dice.randint(0, 40)) / 10) for i in range(300)]
    scenarios = [(i // 5, i % 5, dice.randint(-1, 9), dice.randint(0, 10), Decimal(dice.randint(0, 42)) / 10) for i in range(200)]
    terms = spark.createDataFrame(products, "path string, surrender_years decimal(18,4), guarantee_years decimal(18,4), minimum_rate decimal(18,4)")
    asked = spark.createDataFrame(scenarios, "owner_id bigint, scenario_num int, surrender_period int, guarantee_period int, min_interest_rate decimal(5,2)")
    known = [p[1:] for p in products if p[1] is not None]
    wanted = [
        (o, n, len(known), sum(x < s for x, _, _ in known), sum(y > g for _, y, _ in known), sum(z > r for _, _, z in known),
         sum(x <= s and y >= g and z >= r and (x, y, z) != (s, g, r) for x, y, z in known))
        for o, n, s, g, r in scenarios
    ]
    result = market_position(asked, terms)
    assert sorted(map(tuple, result.collect())) == wanted
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert {tuple(r)[2:] for r in market_position(asked, terms.limit(0)).collect()} == {(0, 0, 0, 0, 0)}
    assert market_position(asked.limit(0), terms).count() == 0
