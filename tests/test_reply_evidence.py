import pytest

from rodovia.plans.evidence import DISPUTE_REPLY_EVIDENCE_SQL, dispute_reply_evidence
from tests.conftest import data_dir
from tests.oracle import duck


def plain(v):
    if isinstance(v, dict):
        return tuple(map(plain, v.values()))
    return tuple(map(plain, v)) if isinstance(v, (list, tuple)) else v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    got = {r.order_id: plain(r) for r in dispute_reply_evidence(spark, data_dir(scale)).collect()}
    want = {r[0]: plain(r) for r in duck(data_dir(scale), DISPUTE_REPLY_EVIDENCE_SQL)}
    assert got == want and any(r[4] for r in got.values())
