"""The outcomes of raw rows when something is missing."""

import pytest

from marketlake.plans import reconciliation
from marketlake.plans.reconciliation import RowsLost, load_reconciliation


def test_a_lost_row_is_noticed(spark, sf0001, monkeypatch):
    build = reconciliation.latest_listings
    # A listing's row that silver takes twice stands for any fault on the way.
    monkeypatch.setattr(reconciliation, "latest_listings", lambda typed: build(typed).unionByName(build(typed).limit(1)))
    monkeypatch.setattr(reconciliation, "outcomes", lambda *args, counted=reconciliation.outcomes: counted(*args[:3], args[3].distinct(), args[4]))
    with pytest.raises(RowsLost, match="listing_dumps"):
        load_reconciliation(spark, sf0001)
