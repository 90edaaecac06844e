"""Small synthetic input tables for tests, in which nearly every row is an edge case."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from cohortspark.domain import ATTRIBUTES, BINARY_ATTRIBUTES
from tests.support import write_table

START = datetime(2024, 1, 1, tzinfo=UTC)

EDGE_CASE_KEYS = [
    "PT-1 ",
    " PT-1",
    "pt-1",
    "PT-1,b",
    'PT-1 "bis"',
    '"',
    "#PT-1",
    "PT\\1\\",
    "PT\n1",
    "PT\r1",
    "PT\r\n1",
    "PT'1",
    "ÅPT",
    "ＰPT",
    "𠮷PT",
    "case_id",
    "PT-" + "long/" * 200,
]
KEYS = EDGE_CASE_KEYS + [f"PT-{i}" for i in range(130)]

EXPORTS = {
    "plain.csv": [
        "case_id,died_within_5_years,msi_status,kras_status,ras_status,nras_status,braf_status",
        "A,1,0.0,M,WT,NA,#N/A N/A",
        "",
        "B,1.0",
        "B,2,1, M,,wt,FAIL",
        ",,,,,,",
        "C,1,0,M,M,M,M,",
        '"D,1,0',
        'E"E,1',
        '"F"x,1',
        '"G ""g"", G","0","","NA","""",WT,"M"',
        " ",
    ],
    "shuffled.csv": [
        '"remark",braf_status,case_id,case_id,size,grade,,never',
        '"' + 'a ""long"", remark ' * 3_000 + '",M,H,ignored,+12,1,x',
        "r,WT,I,ignored,1234567890123456789,1.",
        "r,WT,J,ignored,-1.5e+3,٣",
    ],
    "header-only.csv": ["case_id,msi_status"],
    "broken-header.csv": ['case_id,"msi_status', "K,1"],
    "empty-header.csv": ["", "L", "M,1"],
}


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    manifest = _make_manifest()
    folds = [
        {"repeat_no": repeat, "fold_no": fold} for repeat in (0, 1) for fold in (0, 1)
    ]
    tables = {
        "shard_manifest": manifest,
        "shard_rows": _make_shard_rows(rng, manifest),
        "export_lines": [
            {"file_name": name, "line_no": 5 + 3 * i, "line_text": text}
            for name, lines in EXPORTS.items()
            for i, text in enumerate(lines)
        ],
        "cohort_cases": [
            {
                "case_id": key,
                "died_within_5_years": rng.choice([0, 0, 0, 1, 1, 1, None, 9]),
                **_make_features(rng),
            }
            for key in KEYS
        ],
        "intake_cases": _make_intake_rows(rng),
        "model_specs": [
            _make_model_spec("baseline", 1, "mlp_baseline"),
            _make_model_spec("trees", 5, "gbt", tune_threshold=True),
        ],
        "saved_models": _make_saved_models(),
        "holdout_scores": _make_score_rows(
            rng, ["val", "test", "train"], [{"scored_at": START}]
        ),
        "fold_scores": _make_score_rows(rng, ["inner", "test"], folds),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        for part in range(2):
            write_table(
                folder / f"{name}.parquet" / f"part-{part}.parquet", name, rows[part::2]
            )


def write_learnable_cohort(folder: Path, size: int = 9_000) -> None:
    """Write a cohort whose outcome depends on marker interactions, age and node count, with about 2% edge cases."""
    rng, rows = random.Random(3), []
    for key in EDGE_CASE_KEYS + [f"PT-{i}" for i in range(size)]:
        msi, kras, ras, nras, braf = (
            rng.random() < prevalence for prevalence in (0.3, 0.4, 0.45, 0.1, 0.25)
        )
        age = rng.gauss(63, 12)
        node_count = int(rng.expovariate(0.3))
        logit = (
            -2
            + 1.6 * (kras != msi)
            + 1.2 * (braf and not msi)
            + 0.05 * (age - 63)
            + 0.12 * node_count
        )
        calls = ["M" if is_mutant else "WT" for is_mutant in (kras, ras, nras, braf)]
        row = dict(
            zip(
                ATTRIBUTES,
                [int(rng.random() < 1 / (1 + math.exp(-logit))), int(msi), *calls],
            )
        )
        row |= {
            "case_id": key,
            "age_years": age,
            "node_count": node_count,
            "site_id": rng.randrange(5),
        }
        if rng.random() < 0.02:
            row |= {
                "died_within_5_years": rng.choice([0, 1, None, 9]),
                **_make_features(rng),
            }
        rows.append(row)
    write_table(folder / "cohort_cases.parquet", "cohort_cases", rows)


def _make_manifest() -> list[dict]:
    # File names sort in reverse rank order, and each attribute's last file treats no string as null.
    return [
        {
            "file_name": f"{name} {9 - rank}.csv",
            "attribute": name,
            "file_rank": rank,
            "null_values": null_values,
        }
        for name in ATTRIBUTES
        for rank, null_values in [(1, ["", "NA"]), (2, ["", "NaN", "?"]), (3, [])]
    ]


def _make_shard_rows(rng: random.Random, manifest: list[dict]) -> list[dict]:
    rows = []
    for entry in [*manifest[1:], {"file_name": "unlisted.csv", "attribute": None}]:
        labels = (
            ["0", "1", "0.0", "1.0", "9"]
            if entry["attribute"] in BINARY_ATTRIBUTES
            else ["M", "WT", "M ", "FAIL"]
        )
        for line_no in rng.sample(range(2, 500), 60):
            key = rng.choice([*KEYS[:50], *["CONTROL"] * 25, None, "", "NA"])
            label = rng.choice([*labels * 3, None, "", "NA", "?", 'a,"b"\nc'])
            row = {
                "file_name": entry["file_name"],
                "line_no": line_no,
                "case_id": key,
                "label": label,
            }
            rows += [
                row | {"remark": rng.choice([None, 'x,"y"\nz']), "received_at": START}
            ] * rng.choice([1, 1, 2])
    return rows


def _make_features(rng: random.Random, unseen_categories: tuple[str, ...] = ()) -> dict:
    calls = ["M", "M", "M", "WT", "WT", "WT", None, *unseen_categories]
    return {
        "msi_status": rng.choice([0, 0, 1, 1, None, 2, 10, -1]),
        "kras_status": rng.choice([*calls, "", "it's"]),
        "ras_status": rng.choice([*calls, "M "]),
        "nras_status": rng.choice([*calls, "missing", "équivoque", "𠮷", "Ｐ"]),
        "braf_status": rng.choice([*calls, "FAIL", "m"]),
        "age_years": rng.choice(
            [rng.uniform(20, 90)] * 6 + [None, math.nan, math.inf, -math.inf, 0.0]
        ),
        "node_count": rng.choice([0, 0, 1, 2, 3, 40, None]),
        "site_id": rng.choice([1, 1, 1, 2, 2, -3, 2**40, None, rng.randrange(10, 20)]),
    }


def _make_intake_rows(rng: random.Random) -> list[dict]:
    before_1970 = datetime(1969, 12, 31, 12, tzinfo=UTC)
    timestamps = [
        None,
        START,
        START - timedelta(microseconds=1),
        START + timedelta(days=30),
        before_1970,
    ]
    rows = []
    for intake_id in range(80):
        row = {
            "intake_id": intake_id,
            "case_id": rng.choice([None, *EDGE_CASE_KEYS]),
            **_make_features(rng, ("PENDING",)),
        }
        rows += [
            row | {"sampled_at": rng.choice(timestamps), "received_at": START}
        ] * rng.choice([1, 1, 3])
    return rows


def _make_model_spec(model: str, rank: int, learner: str, **flags: bool) -> dict:
    defaults = dict.fromkeys(
        [
            "use_class_weight",
            "class_weight_in_model",
            "tune_threshold",
            "use_interactions",
        ],
        False,
    )
    return {"model": model, "model_rank": rank, "learner": learner} | defaults | flags


def _make_saved_models() -> list[dict]:
    categories = [
        {"name": "msi_status", "fill": "1", "category": "1"},
        {"name": "kras_status", "fill": "WT", "category": ""},
    ]
    age = {"name": "age_years", "fill": 60.0, "mean": 55.0, "sd": 10.0}
    hidden_layer = {
        "weights": [[0.7, -1.1, 0.3], [-0.4, 0.9, 1.3]],
        "bias": [0.1, -0.2],
    }
    models = {
        "undecided": ([], categories, [{"weights": [[0.0, 0.0]], "bias": [0.0]}]),
        "certain": ([age], [], [{"weights": [[1e6]], "bias": [0.0]}]),
        "layered": (
            [age],
            categories,
            [hidden_layer, {"weights": [[1.2, -0.8]], "bias": [0.05]}],
        ),
    }
    return [
        {
            "model_name": name,
            "numeric_inputs": numeric_inputs,
            "category_inputs": category_inputs,
            "layers": layers,
        }
        for name, (numeric_inputs, category_inputs, layers) in models.items()
    ]


def _make_score_rows(
    rng: random.Random, splits: list[str], run_metadata: list[dict]
) -> list[dict]:
    models = {
        "baseline": rng.random,
        "imp1_l2": lambda: rng.choice([0.0, -0.0, 0.25, 0.5, 0.75, 1.0]),
        "imp2_cw": lambda: 0.5 + rng.randrange(-20, 20) * 1e-15,
        "imp4_full_stack": lambda: 0.3,
    }
    # One tuple per study: (case count, label values, logged splits, logged models).
    studies = [
        (60, [0, 0, 1], splits, models),
        (5, [0, 1], splits, models),
        (3, [0], splits, models),
        (3, [1], splits, models),
        (6, [0, 1], splits[:1], models),
        (6, [0, 1], splits[1:], models),
        (4, [0, 1], splits, ["imp4_full_stack"]),
        (2, [None, 9], splits, models),
    ]
    rows = []
    for study_id, (n_cases, labels, logged_splits, logged_models) in enumerate(studies):
        groups = [
            {"study_id": study_id, "model": model, "split": split, **metadata}
            for model in logged_models
            for split in logged_splits
            for metadata in run_metadata[: 1 if study_id == 1 else None]
        ]
        for group in groups:
            for i in range(n_cases):
                invalid_score = rng.choice([None, math.nan, math.inf, -0.1, 1.5])
                score = (
                    invalid_score if rng.random() < 0.1 else models[group["model"]]()
                )
                row = group | {
                    "case_id": f"PT-{i}",
                    "label": rng.choice(labels),
                    "score": score,
                }
                rows += [row] * rng.choice([1, 1, 1, 2])
    return rows
