"""Comparing accounts with the feed in tasks of bounded size."""

from __future__ import annotations

import re

from riskframe.operators import accounts, statements
from riskframe.session import read_table


def test_tasks_follow_the_number_of_months(spark, small_dir):
    extract = accounts.versions(read_table(spark, small_dir, "card_accounts"))
    current = statements.current_statements(read_table(spark, small_dir, "statement_events"))
    few, many = (statements.reconcile(extract, current, n) for n in (1, 20 * statements.MONTHS_PER_TASK))
    plan = many._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"RepartitionByExpression \[ID#\d+L?, statement_month#\d+\], 20", plan)) == 2
    assert sorted(map(str, few.collect())) == sorted(map(str, many.collect()))
