"""Profile fields, what became of every record, repaired transactions and changed rules."""

from __future__ import annotations

from conftest import as_dicts
from keyflow.plans import balances
from keyflow.sources.logs import read_log


def test_repaired_transactions(spark, fx):
    got = as_dicts(balances.replay_quarantined_transactions(spark, fx))
    before = {r["account"]: r for r in as_dicts(balances.account_balances(spark, fx))}
    sent = [r.asDict() for r in balances.decode(balances.first_send(read_log(spark, fx, "txn_log"))).collect()]
    repaired = [r for r in sent if r["reason"] in ("missing_time", "bad_time")]
    assert repaired and {r["account"] for r in got} == {*before, *(r["account"] for r in repaired)}
    for r in got:
        mine = [x for x in repaired if x["account"] == r["account"]]
        old = before.get(r["account"], {"txn_count": 0, "balance": 0})
        assert r["n_repaired"] == len(mine) and r["txn_count"] == old["txn_count"] + len(mine)
        assert r["balance"] == old["balance"] + sum(x["amount"] for x in mine)
        times = [x["ts"].replace(microsecond=x["ts"].microsecond // 1000 * 1000) for x in mine]
        assert r["last_time"] == max(times + ([old["last_time"]] if "last_time" in old else []))
