import datetime
import math
import os

import numpy as np

from barwise.operators.signals import portfolio_losses
from barwise.plans import signals

DAY = datetime.date(2024, 1, 1)


def test_simulated_losses_follow_the_exact_distribution(spark):
    # Two tickers of one sector average to a fall of 2% on one day and a rise of 1% on two. The other sectors are odd.
    changes = {"AAAAA": [-3.0, 1.0, 1.0], "BBBBB": [-1.0, 1.0, None], "CCCCC": [5.0, None, None], "DDDDD": [None], "EEEEE": [0.0]}
    rows = [(ticker, DAY + datetime.timedelta(i), change) for ticker, values in changes.items() for i, change in enumerate(values)]
    returns = spark.createDataFrame(rows, "ticker string, date date, close_return double")
    sectors = spark.createDataFrame([("AAAAA", "Tools"), ("BBBBB", "Tools"), ("DDDDD", "Silent"), ("EEEEE", None)], "ticker string, sector string")
    got = {r.sector: r for r in portfolio_losses(returns, sectors).collect()}
    assert set(got) == {"Tools", None} and got["Tools"].n_days == 3 and got[None].n_days == 1
    # Without a sector: tickers C and E together, 2.5% on the only day.
    assert math.isclose(got[None].value_at_risk, 100 - 100 * 1.025**20) and math.isclose(got[None].expected_shortfall, 100 - 100 * 1.025**20)
    losses = np.array([100 - 100 * 0.98**n * 1.01**(20 - n) for n in range(21)])
    chances = np.array([math.comb(20, n) * 2**(20 - n) / 3**20 for n in range(21)])

    def worst(share):
        """The mean loss in the worst share of the exact distribution."""
        part = np.diff(np.minimum(np.cumsum(chances[::-1]), share), prepend=0)
        return part @ losses[::-1] / share

    tools = got["Tools"]
    assert chances[losses > tools.value_at_risk + 1e-9].sum() <= 0.06 and chances[losses >= tools.value_at_risk - 1e-9].sum() >= 0.04
    assert worst(0.06) <= tools.expected_shortfall <= worst(0.04)
    assert portfolio_losses(returns.limit(0), sectors).collect() == []


def test_tuning_tests_each_year_by_earlier_ones(spark, data_root, out_dir):
    folder = os.path.join(data_root, "sf0.001")
    # There are no returns in 1990, and none before 2001.
    rows = signals.forecast_tuning(spark, folder, years=(1990, 2001, 2012, 2024), out_dir=out_dir).collect()
    train = signals.return_forecast(spark, folder).where("split = 'train'").toPandas()
    target = train["target_date"].map(lambda date: date.year)
    assert sorted({(r.reg_param, r.elastic_net_param) for r in rows}) == [(a, b) for a in (0.1, 0.3) for b in (0.1, 0.6, 0.8)]
    assert {(r.year, r.n_train, r.n_validation) for r in rows} == {(y, (target < y).sum(), (target == y).sum()) for y in (2012, 2024)} and len(rows) == 12
    totals = {}
    for r in rows:
        totals.setdefault((r.reg_param, r.elastic_net_param, r.chosen), []).append(r.n_validation * r.rmse**2)
        # Hardly worse than the mean of the earlier years.
        assert r.rmse <= 1.05 * ((train["label"][target == r.year] - train["label"][target < r.year].mean())**2).mean()**0.5
    chosen = [key for key in totals if key[2]]
    assert len(totals) == 6 and len(chosen) == 1 and sum(totals[chosen[0]]) == min(map(sum, totals.values()))
    assert "test" in {r.split for r in spark.read.parquet(f"{out_dir}/metrics").where("rmse is not null").collect()}
