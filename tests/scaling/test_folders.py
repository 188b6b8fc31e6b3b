from pitwall.tables.layout import BLOCK_ROWS_SETTING, Blocks
from tests.support.sessions import create_isolated_session


def test_block_size_scales_with_table_size_unless_configured(spark):
    def fit_blocks(session):
        return Blocks.fitted_to(
            session.range(20_000_000).selectExpr("id DIV 1000 AS race"), "race"
        )

    assert fit_blocks(spark).count < 100
    assert (
        fit_blocks(create_isolated_session(spark, {BLOCK_ROWS_SETTING: "50000"})).count
        == 400
    )
