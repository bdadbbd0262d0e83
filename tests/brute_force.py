"""Brute-force reference implementations for verifying the library's results."""

import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from html import unescape

import numpy as np
import pandas as pd

from salescope.schemas import SALES_SCHEMA


def expanded_rows(
    sales: Iterable[tuple], customers: Iterable[tuple], brand: str
) -> list[dict]:
    """Build the many-to-many base table with row-by-row joins."""
    deduped = {row[1:]: row for row in sorted(sales, key=lambda row: -row[0])}
    rows = []
    for values in deduped.values():
        row = dict(zip(SALES_SCHEMA.names, values, strict=True))
        if re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", str(row["ym"])):
            row |= {
                "month": date(*divmod(row["ym"], 100), 1),
                "target": int(row["brand"] == brand),
            }
            row["month_label"] = row["month"].isoformat()[:7]
            locations = {
                tuple(location)
                for key, *location in customers
                if key == row["customer_id"]
            }
            rows += [
                row | {"territory": t, "subchannel": s}
                for t, s in locations or [(None, None)]
            ]
    rows = _join_on_customer_month(rows, "prior_vol", "vol", float)
    return _join_on_customer_month(rows, "prior_discount", "discount", abs)


def _join_on_customer_month(
    rows: list[dict], output_col: str, input_col: str, transform: Callable
) -> list[dict]:
    prior_totals = defaultdict(list)
    running_totals = defaultdict(float)
    for row in sorted(rows, key=lambda row: (row["ym"], row["seq"])):
        if row["target"] and row["customer_id"] is not None:
            has_value = row[input_col] is not None
            prior_totals[row["customer_id"], row["ym"]].append(
                running_totals[row["customer_id"]] * has_value
            )
            running_totals[row["customer_id"]] += transform(row[input_col] or 0)
    return [
        row | {output_col: prior_total}
        for row in rows
        for prior_total in prior_totals.get((row["customer_id"], row["ym"]), [0.0])
    ]


def roc_auc(targets: Sequence[int], scores: Sequence[float]) -> float | None:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    targets = np.asarray(targets)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[targets == 1], scores[targets == 0])
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def design_matrix(df: pd.DataFrame, train_df: pd.DataFrame) -> pd.DataFrame:
    """Apply min-max scaling and one-hot encoding fitted on ``train_df``; append an intercept."""
    columns = {}
    for name in ("prior_discount", "prior_vol"):
        low = train_df[name].min()
        high = train_df[name].max()
        columns[name] = (
            (df[name] - low) / (high - low) if high > low else 0.0 * df[name]
        )
    for name in ("territory", "subchannel"):
        columns |= {
            f"{name}_{v}": 1.0 * (df[name] == v) for v in sorted(set(train_df[name]))
        }
    return pd.DataFrame(columns).assign(intercept=1.0)


def logistic(matrix: pd.DataFrame, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-matrix.to_numpy() @ weights))


def logistic_objective(
    matrix: pd.DataFrame, targets: pd.Series, weights: np.ndarray
) -> float:
    margins = matrix.to_numpy() @ weights
    loss = np.logaddexp(0, margins) - targets.to_numpy() * margins
    return loss.sum() + weights[:-1] @ weights[:-1] / 2


def fit_newton_weights(matrix: pd.DataFrame, targets: pd.Series) -> np.ndarray:
    """Find the weights that minimise ``logistic_objective`` using Newton's method."""
    x = matrix.to_numpy()
    weights = np.zeros(matrix.shape[1])
    penalty = np.diag([1.0] * (len(weights) - 1) + [0.0])
    for _ in range(30):
        p = logistic(matrix, weights)
        gradient = x.T @ (p - targets.to_numpy()) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x + penalty, gradient)
    return weights


def parse_workbook_cells(content: bytes) -> dict[str, dict[int, dict[str, str]]] | None:
    """Return regex-parsed cell values by sheet, row and column letter, or None if unreadable."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str, tag: str = "t") -> str:
        return unescape("".join(re.findall(rf"<{tag}(?: [^>]*)?>([^<]*)</{tag}>", xml)))

    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    rels_xml = parts["xl/_rels/workbook.xml.rels"]
    targets = dict(re.findall(r'Id="(\w+)"[^>]*Target="(?:/xl/)?(.*?)"', rels_xml))
    sheets = {}
    for name, rel_id in re.findall(
        r'name="(.*?)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        rows = sheets[name] = {}
        pattern = r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>'
        for column, row_no, cell_type, xml in re.findall(
            pattern, parts[f"xl/{targets[rel_id]}"], re.S
        ):
            value = extract_text(xml, "t" if cell_type == "inlineStr" else "v")
            value = (
                extract_text(shared_strings[int(value)]) if cell_type == "s" else value
            )
            if value and cell_type != "e":
                rows.setdefault(int(row_no), {})[column] = value
    return sheets
