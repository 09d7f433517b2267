"""Check that rerunning a plan on different data fully overwrites its previous output in the same folder."""

import pytest

from paymart.plans import all_plans
from tests.support import bag

PLANS = all_plans()


@pytest.mark.parametrize(
    "name",
    [
        "monthly_settlement_run",
        "approximate_vector_search",
        "knowledge_base_build",
        "payment_success_model",
    ],
)
def test_rerun_overwrites_previous_output(
    spark, data_root, awkward_dir, tmp_path, name
):
    def run_plan(data_dir: str, output_name: str):
        df = PLANS[name](spark, data_dir, output_dir=str(tmp_path / output_name))
        return bag(
            df.selectExpr(
                *[
                    f"string({column})"
                    for column, dtype in df.dtypes
                    if dtype != "double"
                ]
            )
        )

    run_plan(str(data_root / "sf0.001"), "reused")
    assert run_plan(awkward_dir, "reused") == run_plan(awkward_dir, "fresh")
