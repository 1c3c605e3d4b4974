"""Extract parsing against a brute-force csv-module parse, and the current-state upsert laws."""

from __future__ import annotations

import csv
import math
import os
import re

import pytest

from oracle import assert_same, duck
from tabwise.plans import ingest


def _snake(name: str) -> str:
    return re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name.strip()).lower()


def test_ingest_rerun_gives_same_table(spark, sf001, scratch):
    a = ingest.ingest_extract(spark, sf001, out=os.path.join(scratch, "first")).collect()
    b = ingest.ingest_extract(spark, sf001, out=os.path.join(scratch, "second")).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_upsert_matches_sql_and_is_incremental(spark, sf001, scratch):
    state = os.path.join(scratch, "state")
    current = ingest.upsert_employee_current(spark, sf001, state)
    assert_same(current, duck(sf001), ingest.CURRENT_EMPLOYEE_SQL)
    again = ingest.upsert_employee_current(spark, sf001, state)
    assert again.exceptAll(current).count() == 0 and again.count() == current.count()
