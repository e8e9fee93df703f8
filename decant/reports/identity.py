"""Identity resolution for buyer accounts based on shared email addresses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from decant.functions.text import normalize_email
from decant.operators.components import connected_components
from decant.operators.lookup import Lookup
from decant.session import materialize


def resolve_identities(raw: DataFrame) -> DataFrame:
    """Assign each account to a group: the connected component of accounts linked by shared email addresses.

    The group ID is the smallest ``customer_id`` in the group. Accounts sharing an address are linked to the
    one with the smallest ID rather than pairwise, so a widely shared address adds only one edge per account.
    """
    email = normalize_email(col("email")).alias("address")
    account_emails = materialize(
        raw.filter("customer_id != ''").select("customer_id", email).distinct()
    )

    shared_emails = (
        account_emails.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(F.min("customer_id").alias("first_account"), count("*").alias("accounts"))
        .filter("accounts > 1")
    )
    edges = Lookup(shared_emails.drop("accounts"), ["address"]).matching(account_emails)
    members = connected_components(
        edges.selectExpr("customer_id AS a", "first_account AS b")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    linked_accounts = (
        Lookup(groups, ["component"])
        .matching(members)
        .withColumnRenamed("node", "customer_id")
    )
    return (
        account_emails.select("customer_id")
        .distinct()
        .join(linked_accounts, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "nvl(group_id, customer_id) AS group_id",
            "nvl(group_size, 1) AS group_size",
        )
    )
