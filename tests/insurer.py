"""Generate a small motor insurance dataset with edge cases. All policies, claims and names are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd

MODELS = ["core", "plus", "Value"]


def make_cell_polygon(row: int, col: int) -> list[list[int]]:
    """Return the closed polygon ring of a grid cell."""
    return [
        [100 * (col + x), 100 * (row + y)]
        for x, y in ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    ]


def make_grid_sectors(n_rows: int, n_cols: int) -> pd.DataFrame:
    """Build a full grid of square sectors, with two sectors per district and one area per row."""
    return pd.DataFrame(
        {
            "postcode_sector": f"Q{row:02d} {col:02d}",
            "postcode_district": f"Q{row:02d}-{col // 2}",
            "postcode_area": f"Q{row:02d}",
            "grid_row": row,
            "grid_col": col,
            "easting": 100 * col + 50,
            "northing": 100 * row + 50,
            "boundary": json.dumps(
                {"type": "Polygon", "coordinates": [make_cell_polygon(row, col)]}
            ),
        }
        for row in range(n_rows)
        for col in range(n_cols)
    )


def make_edge_case_tables() -> dict[str, pd.DataFrame]:
    """Build all twelve input tables, keyed by table name."""
    rng = np.random.default_rng(7)
    sectors = _make_sectors(rng)
    policies = _make_policies(rng, sectors)
    factors = _make_factor_tables(rng)
    return {
        "sectors": sectors,
        "motor_policies": policies,
        "bordereaux": _make_bordereaux(rng, policies),
        "predictions": _make_predictions(rng, policies),
        "risk_events": _make_events(rng),
        "renewal_offers": _make_offers(rng),
        "pricing_book": _make_portfolio(rng),
        "monitoring_log": _make_monitoring_log(rng),
        "recalibrations": _make_recalibrations(rng),
        "boosted_trees": _make_trees(rng),
        "factor_tables": factors,
        "vendor_factor_files": _make_vendor_files(factors),
    }


def _with_nulls(
    rng: np.random.Generator, df: pd.DataFrame, *columns: str
) -> pd.DataFrame:
    return df.assign(
        **{
            col: df[col].astype(object).mask(rng.random(len(df)) < 0.04, None)
            for col in columns
        }
    )


def _with_duplicates(df: pd.DataFrame) -> pd.DataFrame:
    """Duplicate some rows, and add skew by repeating one row until it makes up about a third of the table."""
    return pd.concat([df, df[::7], df.iloc[[3] * (len(df) // 2)]], ignore_index=True)


def _offsets_to_dates(start: date, offsets: np.ndarray) -> list[date]:
    return [start + timedelta(days=int(offset)) for offset in offsets]


def _make_sectors(rng: np.random.Generator) -> pd.DataFrame:
    sectors = (
        make_grid_sectors(6, 9)
        .query("grid_col != 6 and not (grid_col > 6 and grid_row in (2, 3))")
        .reset_index(drop=True)
    )
    multipolygon = {
        "coordinates": [
            [make_cell_polygon(0, 0)],
            [
                make_cell_polygon(0, 0)[:2] + make_cell_polygon(0, 0)[1:],
                make_cell_polygon(9, 9),
            ],
        ],
        "type": "MultiPolygon",
    }
    # Boundary edge cases: a multipolygon, a null, deliberately malformed JSON, and duplicates of another boundary.
    boundary_overrides = {
        0: json.dumps(multipolygon),
        9: None,
        18: '{"type": "Polygon", "coord',
        19: '{"type": "Polygon", "coord',
    }
    for index, boundary in (
        boundary_overrides | {30: sectors.boundary[31], 2: sectors.boundary[31]}
    ).items():
        sectors.loc[index, "boundary"] = boundary
    n = len(sectors)
    sectors["area_band"] = rng.choice(list("ABCDEF"), n)
    sectors["deprivation_score"] = rng.integers(1, 12, n) * 2.5
    sectors["current_factor"] = rng.choice([0.0, -1.0, 0.8, 0.9, 1.0, 1.1, 1.3, 1.5], n)
    return _with_nulls(rng, sectors, "area_band", "deprivation_score", "current_factor")


def _make_policies(
    rng: np.random.Generator, sectors: pd.DataFrame, n: int = 1500
) -> pd.DataFrame:
    start_dates = _offsets_to_dates(
        date(2019, 1, 1), np.sort(rng.triangular(0, 2191, 2191, n))
    )
    driver_ages = rng.integers(15, 90, n)
    claim_counts = rng.poisson(0.3, n)
    claim_counts += (driver_ages < 25) * rng.poisson(0.3, n)
    sampled_sectors = rng.choice(
        [*sectors.postcode_sector[:-2], "q00 01", "Nowhere"], n
    )
    nullable_cols = {
        "policy_start": start_dates,
        "area_band": rng.choice([*"ABCDEF" * 8, "c", "D ", ""], n),
        "ncd_years": rng.choice([*range(6)] * 5 + [9], n),
        "vehicle_group": rng.integers(1, 51, n),
        "driver_age": driver_ages,
        "annual_mileage": rng.integers(2, 30, n) * 1000.0,
        "conviction_points": rng.choice([0, 0, 0, 3, 6], n),
        "vehicle_age": rng.integers(0, 15, n),
        "postcode_sector": np.where(
            rng.random(n) < 1 / 3, sectors.postcode_sector[4], sampled_sectors
        ),
        "region_code": rng.choice(["North", "South", "south", "Ånsey"], n),
        "policy_status": rng.choice(
            ["in-force", "expired"] * 8 + ["EXPIRED", "void"], n
        ),
    }
    policies = pd.DataFrame(
        {
            "policy_id": [f"P{number:05d}" for number in rng.permutation(n)],
            "accident_year": [start.year for start in start_dates],
            "exposure_years": rng.choice(
                [1.0] * 20 + [0.75, 0.5, 0.25, 0.1] * 3 + [0.0, -0.2], n
            ),
            "claim_count": claim_counts,
            "incurred": (claim_counts * rng.gamma(2, 1500, n)).round(2),
        }
        | nullable_cols
    )
    policies.loc[::53, "incurred"] = np.resize(
        [-300.0, 0.0, 250_000.0, 60_000.0], len(policies[::53])
    )
    policies.loc[n - 5 :, "region_code"] = "Newland"
    return _with_nulls(rng, policies, *nullable_cols)


def _make_bordereaux(
    rng: np.random.Generator, policies: pd.DataFrame, n: int = 150
) -> pd.DataFrame:
    feed = policies[::20].sample(n, replace=True, random_state=1).reset_index(drop=True)
    feed["batch_date"] = rng.choice(
        [date(2025, 1, 31), date(2025, 2, 28), date(2025, 4, 30)], n
    )
    feed["incurred"] = rng.integers(0, 3, n) * 1000.0
    feed["area_band"] = rng.choice(list("ABC"), n)
    feed.loc[::4, "policy_id"] = rng.choice(
        [f"NEW{number}" for number in range(25)], len(feed[::4])
    )
    feed.loc[::9, "accident_year"] = 2018
    feed.loc[5, "area_band"] = "G"
    invalid_batch = feed.head(1).assign(batch_date=date(2025, 3, 31), policy_id=None)
    feed = _with_nulls(
        rng,
        feed,
        "policy_id",
        "accident_year",
        "exposure_years",
        "claim_count",
        "area_band",
    )
    return _with_duplicates(pd.concat([feed, invalid_batch]))


def _make_predictions(rng: np.random.Generator, policies: pd.DataFrame) -> pd.DataFrame:
    batches = []
    for prediction_date in (date(2024, 6, 30), date(2024, 9, 30), date(2024, 12, 31)):
        ids = [*policies.policy_id[policies.accident_year >= 2022], "UNKNOWN"]
        batch = {
            "policy_id": ids,
            "prediction_date": prediction_date,
            "model_name": rng.choice(MODELS, len(ids), p=[0.7, 0.29, 0.01]),
            "freq_pred": np.where(
                rng.random(len(ids)) < 1 / 3, 0.25, rng.integers(0, 90, len(ids)) / 128
            ),
            "challenger_freq": rng.integers(0, 12, len(ids)) / 16,
            "sev_pred": rng.integers(-2, 60, len(ids)) * 100.0,
        }
        batches.append(
            _with_nulls(
                rng, pd.DataFrame(batch), "freq_pred", "challenger_freq", "sev_pred"
            )
        )
    batches[0].loc[3, "sev_pred"] = -np.inf
    batches[2].loc[3, "freq_pred"] = np.inf
    batches[2].loc[4, "model_name"] = "retired"
    return pd.concat(batches)


def _make_events(rng: np.random.Generator, n: int = 500) -> pd.DataFrame:
    timestamps = [
        datetime(2024, 10, 20, tzinfo=UTC) + timedelta(hours=int(hour))
        for hour in rng.integers(0, 480, n)
    ]
    events = {
        "event_id": range(n),
        "event_time": timestamps,
        "ingest_time": timestamps,
        "event_type": rng.choice(
            [
                "quote",
                "quote",
                "exposure",
                "exposure",
                "exposure",
                "claim",
                "CLAIM",
                "heartbeat",
            ],
            n,
        ),
        "model_name": rng.choice([*MODELS, "unscored"], n, p=[0.6, 0.3, 0.05, 0.05]),
        "freq_pred": rng.integers(0, 60, n) / 128,
        "exposure_years": rng.choice([1.0, 1.0, 0.5, 0.0], n),
    }
    return _with_duplicates(
        _with_nulls(
            rng, pd.DataFrame(events), "event_time", "freq_pred", "exposure_years"
        )
    )


def _make_offers(rng: np.random.Generator, n: int = 600) -> pd.DataFrame:
    last_premium = rng.integers(0, 40, n) * 25.0
    price_change = rng.integers(-4, 7, n) * 0.05
    offer_price = (np.maximum(last_premium, 100) * (1 + price_change)).round(2)
    nullable_cols = {
        "driver_age": rng.integers(17, 80, n),
        "ncd_years": rng.integers(0, 6, n),
        "vehicle_band": rng.choice(list("ABC"), n),
        "region_code": rng.choice(["North", "Ånsey"], n),
        "channel": rng.choice(["PCW", "direct", "broker"], n),
        "last_premium": last_premium,
        "log_price_change": np.log1p(price_change).round(4),
        "tech_prem": (offer_price * rng.uniform(0.6, 1.1, n)).round(2),
        "enbp": (
            offer_price + rng.choice([0, -0.01, -0.02, 0.01, -50, 30, 80, -5000], n)
        ).round(2),
        "renewed": (rng.random(n) < 0.7 - price_change).astype(int),
    }
    offers = pd.DataFrame(
        {
            "offer_id": range(n),
            "renewal_date": date(2024, 5, 1),
            "offer_price": offer_price,
        }
        | nullable_cols
    )
    return _with_duplicates(_with_nulls(rng, offers, *nullable_cols))


def _make_portfolio(rng: np.random.Generator, n: int = 300) -> pd.DataFrame:
    technical_price = rng.integers(0, 40, n) * 25.0
    is_renewal = rng.random(n) < 0.6
    nullable_cols = {
        "channel": rng.choice(["PCW", "direct"], n),
        "tenure": rng.integers(0, 25, n).astype(float),
        "current_premium": technical_price * rng.uniform(0.95, 1.15, n),
        "p_demand": rng.choice([0.9, 0.95, 0.98, 1.0], n),
        "elasticity": rng.choice([-6, -4.5, -3, -2, -1.3, -1.0, -0.6, 0.0], n),
        "enbp": is_renewal * technical_price * rng.uniform(0.98, 1.3, n),
    }
    required_cols = {
        "renewal_flag": is_renewal,
        "technical_price": technical_price,
        "expected_loss_cost": technical_price * rng.uniform(0.7, 0.8, n),
    }
    return _with_nulls(
        rng,
        pd.DataFrame({"policy_id": map(str, range(n))} | required_cols | nullable_cols),
        *nullable_cols,
    )


def _make_monitoring_log(rng: np.random.Generator, n: int = 160) -> pd.DataFrame:
    period_ends = rng.choice(pd.date_range("2022-11-30", periods=20, freq="ME").date, n)
    ae_ratio = rng.choice([0.84, 0.85, 0.9, 0.97, 1.0, 1.0, 1.03, 1.06, 1.1, 1.15], n)
    nullable_cols = {
        "ae_ci_lower": (ae_ratio - 0.03).round(2),
        "ae_ci_upper": (ae_ratio + 0.03).round(2),
        "gini_ref": 0.35,
        "gini_cur": rng.choice([0.32, 0.33, 0.39], n),
        "gini_p_value": rng.choice([0.01, 0.05, 0.5, 0.9], n),
        "score_psi": rng.random(n),
    }
    runs = {
        "run_id": rng.permutation(n),
        "run_date": [
            end + timedelta(days=int(lag))
            for end, lag in zip(period_ends, rng.choice([1, 2, 6, 9], n))
        ],
        "model_name": rng.choice(MODELS, n),
        "period_end": period_ends,
        "recommendation": rng.choice(
            [
                "NO_ACTION",
                "MONITOR_CLOSELY",
                "RECALIBRATE",
                "REFIT",
                "INVESTIGATE",
                "refit",
            ],
            n,
        ),
        "ae_ratio": ae_ratio,
    }
    return _with_duplicates(
        _with_nulls(rng, pd.DataFrame(runs | nullable_cols), *nullable_cols)
    )


def _make_recalibrations(rng: np.random.Generator, n: int = 30) -> pd.DataFrame:
    effective_dates = [
        date(2023, 2, 28),
        date(2023, 6, 10),
        date(2023, 6, 20),
        date(2023, 6, 30),
        date(2024, 3, 31),
        date(2025, 2, 1),
    ]
    recalibrations = {
        "recalibration_id": rng.permutation(n),
        "model_name": rng.choice(["core", "plus", "other"], n),
        "effective_from": rng.choice(effective_dates, n),
        "recalibration_factor": rng.uniform(0.8, 1.2, n),
        "logged_date": date(2024, 1, 1),
        "reason": "first line\nsecond line",
    }
    return _with_nulls(rng, pd.DataFrame(recalibrations), "reason")


def _make_trees(rng: np.random.Generator) -> pd.DataFrame:
    thresholds = [
        ("driver_age", 24),
        ("driver_age", 60.5),
        ("ncd_years", 2),
        ("vehicle_group", 30),
        ("annual_mileage", 9000),
    ]
    splits = [
        {"feature": name, "threshold": float(value)} for name, value in thresholds
    ]
    splits += [{"feature": "area_band", "category": band} for band in "AD"]
    return pd.DataFrame(
        {
            "tree_id": tree_id,
            "splits": list(rng.choice(splits, depth)),
            "leaf_values": list(rng.normal(-0.1, 0.2, 2**depth)),
            "leaf_weights": list(rng.choice([0.0, 0.0, 1.0, 7.0], 2**depth)),
        }
        for tree_id, depth in enumerate([0, 1, 2, 3, 3, 4, 4, 5])
    )


def _make_factor_tables(rng: np.random.Generator) -> pd.DataFrame:
    levels_by_feature = {
        "area_band": "ABCc",
        "region_code": ["North", "South", "Ånsey"],
        "driver_age": map(str, range(20, 60, 3)),
        "ncd_years": ["0", "1", "2", "05"],
        "conviction_points": ["12", "15"],
    }
    feature_level_pairs = [
        (feature, level)
        for feature, levels in levels_by_feature.items()
        for level in levels
    ]
    return pd.DataFrame(
        {
            "model_name": model,
            "model_version": version,
            "effective_from": date(2020 + version, 4, 1),
            "feature": feature,
            "factor_level": level,
            "relativity": rng.choice([0.8, 1.0, 1.0, 1.04, 1.1, 1.2]),
        }
        for model in ("frequency", "severity", "tariff")
        for version in (1, 2, 4)
        for feature, level in feature_level_pairs
        if rng.random() < 0.9
    )


def _make_vendor_files(factors: pd.DataFrame) -> pd.DataFrame:
    edge_case_lines = [
        "area_band,A,n/a,",
        "",
        'area_band,"A",1.0004,0.1',
        "area_band,B,0,",
        "area_band,C,NaN,",
        '"a,b",c,1,',
        "stray",
    ]
    return pd.DataFrame(
        {
            "file_name": f"{model}_{version}.csv",
            "model_name": model,
            "model_version": version,
            "csv_text": ("\r\n" if version == 2 else "\n").join(
                [
                    "Factor,Level,Relativity,SE",
                    *edge_case_lines,
                    *(
                        f"{row.feature},{row.factor_level},{row.relativity},"
                        for row in group.itertuples()
                    ),
                ]
            ),
        }
        for (model, version), group in factors.groupby(["model_name", "model_version"])
    )
