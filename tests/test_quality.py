"""Row checks, code clean-up, repair of misfiled rows and load-request validation."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import re

import pytest
from pyspark.sql import functions as F

from tradeloom.operators.quality import check_contracts, distinct_by_id, repair_misfiled, standardize_codes
from tradeloom.schemas import CONTRACTS_SCHEMA

VOCAB = [("jurisdiction", "DE"), ("jurisdiction", "PL"), ("sector", "Telecom"), ("sector", "Utilities"),
         ("currency", "EUR"), ("currency", "USD")]
UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def vocab(spark):
    return spark.createDataFrame(VOCAB, "kind string, value string")


def contract(**kw):
    base = dict(
        id="0123abcd-0000-1111-2222-333344445555", trade_id="trade_123456", counterparty_id_1="Alpha Bank",
        counterparty_id_2="qwer", counterparty_jurisdiction_1="DE", counterparty_jurisdiction_2="PL",
        counterparty_sector_1="Telecom", counterparty_sector_2="Utilities", notional_currency="EUR",
        notional_amount=1000.5, reporting_timestamp=dt.datetime(2026, 6, 1, 9, 30, tzinfo=UTC),
        execution_date=dt.date(2026, 6, 2),
    )
    base.update(kw)
    return tuple(base[f.name] for f in CONTRACTS_SCHEMA.fields)


# made-up contract rows, each breaking one rule (or none)
CASES = [
    (contract(), []),
    (contract(id="0123ABCD-0000-1111-2222-333344445555"), ["id"]),
    (contract(trade_id=""), []),
    (contract(trade_id=None), ["trade_id"]),
    (contract(trade_id="trade_99999"), ["trade_id"]),
    (contract(trade_id="trade_0100000"), ["trade_id"]),
    (contract(trade_id="trade_10000001"), ["trade_id"]),
    (contract(counterparty_id_2=""), ["party"]),
    (contract(counterparty_jurisdiction_2="PO"), ["jurisdiction"]),
    (contract(counterparty_jurisdiction_1="de"), ["jurisdiction"]),
    (contract(counterparty_sector_2=None), ["sector"]),
    (contract(notional_currency=" EUR"), ["currency"]),
    (contract(notional_amount=None), ["amount"]),
    (contract(notional_amount=-1.0), ["amount"]),
    (contract(reporting_timestamp=dt.datetime(2026, 6, 1, 16, 0, tzinfo=UTC)), ["timestamp"]),
    (contract(reporting_timestamp=dt.datetime(2026, 6, 1, 8, 0, 0, 500, tzinfo=UTC)), ["timestamp"]),
    (contract(reporting_timestamp=dt.datetime(2026, 6, 1, 15, 59, 59, tzinfo=UTC)), []),
    (contract(execution_date=None), ["date"]),
    (contract(notional_currency="eur", execution_date=None), ["currency", "date"]),
]


def test_check_contracts(spark, vocab):
    df = spark.createDataFrame([c for c, _ in CASES], CONTRACTS_SCHEMA).withColumn("n", F.monotonically_increasing_id())
    got = [(r.passed, r.failed_checks) for r in check_contracts(df, vocab).orderBy("n").collect()]
    assert got == [(not f, f) for _, f in CASES]


def test_standardize_codes(spark):
    # made-up dirty codes
    rows = [contract(trade_id="", counterparty_id_1=" Alpha Bank\t", counterparty_jurisdiction_1=" po",
                     counterparty_jurisdiction_2="de ", notional_currency=" usd")]
    out = standardize_codes(spark.createDataFrame(rows, CONTRACTS_SCHEMA)).first()
    assert out.trade_id is None and out.counterparty_id_1 == "Alpha Bank"
    assert (out.counterparty_jurisdiction_1, out.counterparty_jurisdiction_2, out.notional_currency) == ("PL", "DE", "USD")
    assert out.counterparty_sector_1 == "Telecom"


def test_repair_misfiled(spark, vocab):
    # made-up row written by position: id_2 holds sector 1, sector_2 holds jurisdiction 2
    good = contract(id="a")
    bad = contract(id="b", counterparty_id_2="Telecom", counterparty_jurisdiction_2="qwer",
                   counterparty_sector_1="Utilities", counterparty_sector_2="PL")
    out = {r.id: r for r in repair_misfiled(spark.createDataFrame([good, bad], CONTRACTS_SCHEMA), vocab).collect()}
    assert not out["a"].repaired and out["a"].counterparty_id_2 == "qwer"
    b = out["b"]
    assert b.repaired
    assert (b.counterparty_id_2, b.counterparty_jurisdiction_2, b.counterparty_sector_1, b.counterparty_sector_2) == (
        "qwer", "PL", "Telecom", "Utilities")


def test_distinct_by_id_is_idempotent(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    c = spark.read.parquet(f"{sf}/contracts.parquet")
    once = distinct_by_id(c)
    twice = distinct_by_id(once)
    assert once.count() == c.select("id").distinct().count() == twice.count()


def _expected_request(action, config):
    ok = action in ("create", "delete")
    try:
        cfg = json.loads(config) if config is not None else None
    except ValueError:
        cfg = None
    ok = ok and isinstance(cfg, dict)
    name = None
    if ok:
        d = cfg.get("database")
        name = d.get("name") if isinstance(d, dict) else None
        ok = isinstance(name, str) and re.match(r"^[A-Za-z_][A-Za-z0-9_]*$", name) is not None
    b = s = None
    if ok and action == "create":
        try:
            c = cfg["database"]["tables"]["contracts"]
        except (KeyError, TypeError):
            c = None

        def whole(x):
            return isinstance(x, (int, float)) and not isinstance(x, bool) and x == math.floor(x) and x >= 1

        b, s = (c.get("batches"), c.get("batch_size")) if isinstance(c, dict) else (None, None)
        ok = whole(b) and whole(s)
        b, s = (int(b), int(s)) if ok else (None, None)
    return ok, (name if ok else None), b, s
