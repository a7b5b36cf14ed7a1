import hashlib
import hmac
from collections import Counter

import pytest

from rodovia.plans import public_mart as pm
from rodovia.plans.chargebacks import build_chargeback_mart
from rodovia.plans.common import source
from tests.conftest import data_dir

KEY = "invented key for this test"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_row_by_plain_python(spark, scale, tmp_path):
    mart = build_chargeback_mart(source(spark, data_dir(scale), "tickets_all"), source(spark, data_dir(scale), "dispute_hooks"))
    want = Counter()
    for row in mart.collect():
        r = row.asDict()
        for c in pm.PSEUDONYMS:
            r[c] = r[c] and hmac.new(KEY.encode(), r[c].encode(), hashlib.sha256).hexdigest()
        for c in pm.BIRTH_DATES:
            r[c] = r[c] and r[c].replace(month=1, day=1)
        born, paid = r["data_de_nascimento_do_cliente"], r["data_de_pagamento"]
        if born and paid:
            gap = type(paid)(born.year, 1, 1) - paid
            r["idade_titular"] = (gap.days * 86_400_000_000 + gap.seconds * 1_000_000 + gap.microseconds) * 1000
        want[tuple(r.values())] += 1
    public = pm.chargeback_mart_public(spark, data_dir(scale), KEY, str(tmp_path / "public"))
    assert public.dtypes == mart.dtypes
    assert Counter(map(tuple, public.collect())) == want


def test_key_stays_secret(spark, sf_dir):
    mart = build_chargeback_mart(source(spark, sf_dir, "tickets_all"), source(spark, sf_dir, "dispute_hooks"))
    public = pm.without_personal_data(mart, KEY.encode())
    assert KEY not in public._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pm.without_personal_data(mart, b"")
