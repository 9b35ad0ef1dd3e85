"""Plain Spark SQL versions of the profiles, silver tables and gold reports, for data warehouse users.

Each `NAME.sql` file is a single SELECT over `bronze_claims`, `bronze_members`, `bronze_providers` or
`silver_member_claims`, and can be used unchanged in a view or a CREATE TABLE statement. Run them in ANSI
mode (Spark's default), where amounts of 1e21 or more raise an error instead of being skipped.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from claimstrata.plans.member_claims import BronzeTables
from claimstrata.settings import require_one_of

SILVER_VIEW = "silver_member_claims"

SUMMARIES = (
    "claim_quality_metrics",
    "monthly_cost_summary",
    "provider_specialty_summary",
)
STATEMENTS = (
    "claims_profile",
    "members_profile",
    "providers_profile",
    SILVER_VIEW,
    *SUMMARIES,
)


def load_statement(name: str) -> str:
    """Return the SQL text of the named statement."""
    require_one_of("statement", name, STATEMENTS)
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def register_views(bronze: BronzeTables) -> None:
    """Register temp views for the bronze tables and for the silver claims derived from them in SQL."""
    for feed, df in bronze._asdict().items():
        df.createOrReplaceTempView(f"bronze_{feed}")
    register_silver(report(bronze.claims.sparkSession, SILVER_VIEW))


def register_silver(member_claims: DataFrame) -> None:
    """Register silver claims, such as the lake's stored table, as a temp view. The summaries read only this view."""
    member_claims.createOrReplaceTempView(SILVER_VIEW)


def report(spark: SparkSession, name: str) -> DataFrame:
    """Run the named statement against the registered views."""
    return spark.sql(load_statement(name))
