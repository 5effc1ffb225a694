"""Naive reference implementations of the computations that cannot be expressed in SQL."""

import math
import re
from dataclasses import dataclass
from datetime import date
from xml.etree import ElementTree

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from strainline import schemas
from strainline.schemas import MODEL_FEATURES, RISK_LEVELS
from tests.building import FIRST_DAY_NOON, CHECKIN_CSV_HEADER, to_arrow_table, read_rows
from tests.comparing import run_sql_definition

_CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,\r\n]*))(,|\r?\n|\Z)')
_NUMBER_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)


def parse_export_records(xml_text: str | None) -> list[tuple] | None:
    """Parse the records of an XML export, returning None if it is missing or malformed."""
    try:
        elements = ElementTree.fromstring(xml_text or "").iter("Record")
    except ElementTree.ParseError:
        return None
    return [
        tuple(map(e.get, ("type", "value", "unit", "startDate", "endDate")))
        for e in elements
    ]


def load_valid_exports(warehouse: str) -> list[dict]:
    """Load the well-formed exports with their parsed records, oldest first."""
    files = read_rows(warehouse, "export_files")
    files = [
        {**file, "records": parse_export_records(file["xml_text"])} for file in files
    ]
    valid_files = [file for file in files if file["records"] is not None]
    return sorted(
        valid_files, key=lambda file: (file["received_at"], file["export_id"])
    )


def compute_latest_export_daily(warehouse: str) -> pa.Table:
    latest_exports = {
        file["subject_id"]: file for file in load_valid_exports(warehouse)
    }
    records = [
        dict(zip(schemas.RECORDS_SCHEMA, [subject_id, *fields, FIRST_DAY_NOON]))
        for subject_id, file in latest_exports.items()
        for fields in file["records"]
    ]
    daily_metrics = run_sql_definition(
        warehouse,
        "daily_metrics",
        wearable_records=to_arrow_table(records, schemas.RECORDS_SCHEMA),
    )
    enriched_rows = [
        {**latest_exports[row["subject_id"]], **row}
        for row in daily_metrics.to_pylist()
    ]
    return to_arrow_table(enriched_rows, schemas.EXPORT_DAILY_SCHEMA)


def parse_csv_rows(csv_text: str | None) -> list[list[str]]:
    rows, row = [], []
    for match in _CSV_FIELD_PATTERN.finditer((csv_text or "").removeprefix("\ufeff")):
        quoted, unquoted, delimiter = match.groups()
        if row or delimiter == "," or unquoted != "":
            row.append(unquoted if quoted is None else quoted.replace('""', '"'))
        if row and delimiter != ",":
            rows.append(row)
            row = []
    return rows


def parse_checkins(file: dict) -> list[dict]:
    header, *rows = parse_csv_rows(file["csv_text"]) or [[]]
    if not {*CHECKIN_CSV_HEADER.split(",")} <= {*header}:
        return []
    row_dicts = [dict(reversed([*zip(header, row)])) for row in rows]
    return [
        {
            **file,
            "local_date": _parse_date(fields.get("date", "")),
            **{
                n: _parse_number(fields.get(n, ""), dtype)
                for n, dtype in schemas.CHECKIN_ANSWERS.items()
            },
            **{name: fields.get(name) or None for name in ("notes", "weight_kg")},
            "line_no": line_no,
        }
        for line_no, fields in enumerate(row_dicts, start=1)
    ]


def _parse_date(text: str) -> date | None:
    try:
        return (
            date.fromisoformat(text) if re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        )
    except ValueError:
        return None


def _parse_number(text: str, dtype: str) -> float | int | None:
    if not _NUMBER_PATTERN.fullmatch(text) or math.isinf(number := float(text)):
        return None
    if dtype == "int":
        return int(number) if number.is_integer() and abs(number) < 2**31 else None
    return number


@dataclass
class ReferenceObjective:
    """In-memory logistic regression objective, with no coefficient constrained or centred."""

    train: pd.DataFrame
    features: tuple[str, ...] = tuple(MODEL_FEATURES)
    penalty: float = 1.0

    def __post_init__(self):
        class_counts = self.train.risk_level.value_counts()
        self.levels = [level for level in RISK_LEVELS if level in class_counts]
        self.level_weights = len(self.train) / (len(class_counts) * class_counts)
        self.medians = self.train[list(self.features)].median()
        self.shape = (3 if len(self.levels) == 3 else 1, 1 + len(self.features))

    def design(self, df: pd.DataFrame) -> np.ndarray:
        """Build the design matrix from an intercept and the median-imputed features.

        The reference solver stalls on values of 1e12, so they are replaced with 1e6, which gives
        the same minimum to six digits.
        """
        imputed = df[list(self.features)].fillna(self.medians)
        return np.c_[np.ones(len(df)), imputed.replace(1e12, 1e6)]

    def log_chances(self, coefficients: np.ndarray, df: pd.DataFrame) -> np.ndarray:
        logits = self.design(df) @ coefficients.T
        logits = logits if len(self.levels) == 3 else np.c_[np.zeros(len(df)), logits]
        return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)

    def weighted_truth(self, df: pd.DataFrame) -> np.ndarray:
        return np.array(
            [
                (df.risk_level == level) * self.level_weights[level]
                for level in self.levels
            ]
        ).T

    def loss(self, coefficients: np.ndarray) -> float:
        log_loss = -np.sum(
            self.weighted_truth(self.train) * self.log_chances(coefficients, self.train)
        )
        return log_loss + self.penalty * np.sum(coefficients[:, 1:] ** 2) / 2

    def optimum(self) -> np.ndarray:
        x = self.design(self.train)
        targets = self.weighted_truth(self.train)
        sample_weights = targets.sum(axis=1)
        fitted_classes = slice(-self.shape[0], None)
        ridge = np.tile([0, *[self.penalty] * len(self.features)], self.shape[0])
        coefficients = np.zeros(self.shape)
        for _ in range(200):
            p = np.exp(self.log_chances(coefficients, self.train))[:, fitted_classes]
            residual = sample_weights[:, None] * p - targets[:, fitted_classes]
            gradient = (residual.T @ x).ravel() + ridge * coefficients.ravel()
            covariance = p[:, :, None] * (np.eye(p.shape[1]) - p[:, None, :])
            loss_hessian = np.einsum(
                "n,nab,ni,nj->aibj", sample_weights, covariance, x, x
            )
            hessian = loss_hessian.reshape(coefficients.size, -1) + np.diag(
                ridge + 1e-8
            )
            step = np.linalg.solve(hessian, gradient).reshape(self.shape)
            if gradient @ step.ravel() < 1e-10:
                return coefficients
            while self.loss(coefficients - step) > self.loss(coefficients):
                step /= 2
            coefficients = coefficients - step
        pytest.fail("the plain solver did not converge")

    def assert_test_figures(self, metrics: dict, test_df: pd.DataFrame) -> None:
        """Assert that any standard metrics present in ``metrics`` match the reference optimum."""
        labels = test_df.risk_level.to_numpy()
        predictions = self.predict(test_df)
        is_correct = labels == predictions
        f1 = [
            2
            * np.sum(is_correct & (labels == level))
            / max(np.sum(labels == level) + np.sum(predictions == level), 1)
            for level in RISK_LEVELS
        ]
        expected = {
            "train_rows": len(self.train),
            "test_rows": len(test_df),
            "objective": self.loss(self.optimum()),
            "accuracy": is_correct.mean(),
            "macro_f1": np.mean(f1),
            "high_recall": np.sum(is_correct & (labels == "high"))
            / max(np.sum(labels == "high"), 1),
        }
        common_keys = expected.keys() & metrics.keys()
        assert {k: metrics[k] for k in common_keys} == pytest.approx(
            {k: expected[k] for k in common_keys}
        )

    def predict(self, df: pd.DataFrame) -> np.ndarray:
        return np.array(self.levels)[
            self.log_chances(self.optimum(), df).argmax(axis=1)
        ]


def load_labelled_examples(warehouse: str, **table_overrides: pa.Table) -> pd.DataFrame:
    """Load the labelled examples with their split and their per-subject row number and count."""
    df = run_sql_definition(warehouse, "examples", **table_overrides).to_pandas()
    df = df.sort_values(["local_date", "checkin_id"], ignore_index=True)
    by_subject = df.groupby("subject_id").checkin_id
    return df.assign(
        row_no=by_subject.cumcount() + 1, subject_rows=by_subject.transform("size")
    )


def split_train_test(examples: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return (
        examples[examples.split_name == "train"],
        examples[examples.split_name == "test"],
    )
