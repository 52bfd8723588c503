import datetime

import numpy as np

from barwise.operators.correlation import correlated_tickers


def test_nearest_peers_equal_a_plain_search_for_any_block_size(spark):
    rng = np.random.default_rng(5)
    market = rng.normal(size=60)
    changes = {f"T{i:02}": market * rng.random() + rng.normal(size=60) for i in range(12)}
    # Made-up odd stocks: two that move alike, a flat one, one that is flat while it shares days with another, and a short one.
    changes |= {"TWIN1": changes["T00"] * 2, "TWIN2": changes["T00"] * 3, "FLAT": np.full(60, 0.1), "SHORT": rng.normal(size=60)}
    changes["HALF"] = np.where(np.arange(60) < 40, 7.3, changes["T01"])
    days = {name: {d for d in range(60) if rng.random() < 0.9} for name in changes} | {"SHORT": set(range(10)), "T02": set(range(40))}
    rows = [(name, datetime.date(2024, 1, 1) + datetime.timedelta(d), float(values[d]) if d in days[name] else None)
            for name, values in changes.items() for d in range(60)]
    want = set()
    for name in changes:
        found = []
        for peer in changes:
            both = sorted(days[name] & days[peer])
            x, y = changes[name][both], changes[peer][both]
            if peer != name and len(both) >= 20 and np.ptp(x) > 0 and np.ptp(y) > 0:
                found.append((-round(np.corrcoef(x, y)[0, 1], 9), peer, len(both)))
        want |= {(name, rank, peer, n, -value) for rank, (value, peer, n) in enumerate(sorted(found)[:3], 1)}
    returns = spark.createDataFrame(rows, "ticker string, date date, close_return double")
    for period, part in ((20, 300), (180, 1_000_000)):
        got = correlated_tickers(returns, k=3, least_days=20, period_days=period, part_returns=part).collect()
        assert {(r.ticker, r.rank, r.peer, r.n_days, round(r.correlation, 9)) for r in got} == want and len(got) == len(want)
    assert correlated_tickers(returns.limit(0)).collect() == []
