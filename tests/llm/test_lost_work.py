"""Tests that retrying partially completed tasks does not change results. The password is fake."""

from random import Random

import pytest

from tests.llm.corpora import corpus, generate_prose
from tests.test_lost_work import fail_first_attempt
from tillstream.llm.exact_dedup import exact_duplicates
from tillstream.llm.line_dedup import drop_common_lines
from tillstream.llm.minhash import near_duplicates
from tillstream.llm.secret_scan import scan_secrets


@pytest.mark.parametrize(
    "operator", [exact_duplicates, drop_common_lines, near_duplicates, scan_secrets]
)
def test_task_retries_do_not_change_operator_results(spark, operator):
    rows = [
        (doc_id, f"{generate_prose(Random(doc_id % 5))}\npassword=k9Qw2m{doc_id % 3}")
        for doc_id in range(28)
    ]
    docs = corpus(spark, rows, clashing=False)
    assert sorted(operator(fail_first_attempt(docs)).collect()) == sorted(
        operator(docs).collect()
    )
