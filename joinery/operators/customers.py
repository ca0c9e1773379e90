"""Customer views.

A customer is a ``customers`` row; its person or company record lives in a subtype table keyed by
the same id.  The two views below resolve a customer that sits in both, or in neither,
differently, and both behaviours are kept: the directory lets the person win on everything, the
listing types a customer as a company whenever a company record exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.frames import conform
from joinery.sources.tables import Tables

DIRECTORY_COLUMNS = (
    "customer_id bigint, address string, city string, postal_code string, "
    "customer_type string, name_or_company string, email string"
)
LISTING_COLUMNS = (
    "customer_id bigint, customer_name string, email string, address string, city string, "
    "postal_code string, nip bigint, customer_type string"
)


def _with_subtypes(t: Tables) -> DataFrame:
    person = t["individual_customers"].select(
        "customer_id", F.lit(True).alias("_is_person"), "firstname", "lastname",
        F.col("email").alias("person_email"))
    company = t["company_customers"].select(
        "customer_id", F.lit(True).alias("_is_company"), F.col("name").alias("company_name"),
        "nip", F.col("email").alias("company_email"))
    return (t["customers"].join(person, "customer_id", "left")
            .join(company, "customer_id", "left"))


def customer_directory(t: Tables) -> DataFrame:
    """One row per customer: the person record wins on type, name and email."""
    c = _with_subtypes(t)
    person = F.col("_is_person").isNotNull()
    company = F.col("_is_company").isNotNull()
    # The person's name joins its parts with one space; a missing part counts as empty text.
    person_name = F.concat_ws("", F.col("firstname"), F.lit(" "), F.col("lastname"))
    out = c.select(
        "customer_id", "address", "city", "postal_code",
        F.when(person, F.lit(labels.DIRECTORY_INDIVIDUAL))
        .when(company, F.lit(labels.DIRECTORY_COMPANY))
        .otherwise(F.lit(labels.DIRECTORY_UNKNOWN)).alias("customer_type"),
        F.when(person, person_name).when(company, F.col("company_name")).alias("name_or_company"),
        F.when(person, F.col("person_email")).when(company, F.col("company_email")).alias("email"),
    )
    return conform(out, DIRECTORY_COLUMNS)


def customers_all(t: Tables) -> DataFrame:
    """One row per customer: name and email prefer the person, the type prefers the company."""
    c = _with_subtypes(t)
    person_name = F.when(
        F.col("_is_person").isNotNull(),
        F.concat(F.col("firstname"), F.lit(" "), F.col("lastname")))
    out = c.select(
        "customer_id",
        F.coalesce(person_name, F.col("company_name")).alias("customer_name"),
        F.coalesce(F.col("person_email"), F.col("company_email")).alias("email"),
        "address", "city", "postal_code", "nip",
        F.when(F.col("_is_company").isNotNull(), F.lit(labels.LISTING_COMPANY))
        .otherwise(F.lit(labels.LISTING_INDIVIDUAL)).alias("customer_type"),
    )
    return conform(out, LISTING_COLUMNS)


CUSTOMER_DIRECTORY_SQL = """
SELECT c.customer_id, c.address, c.city, c.postal_code,
       CASE WHEN i.customer_id IS NOT NULL THEN 'Indywidualny'
            WHEN k.customer_id IS NOT NULL THEN 'Firma' ELSE 'Nieznany' END AS customer_type,
       CASE WHEN i.customer_id IS NOT NULL THEN coalesce(i.firstname, '') || ' ' || coalesce(i.lastname, '')
            WHEN k.customer_id IS NOT NULL THEN k.name END AS name_or_company,
       CASE WHEN i.customer_id IS NOT NULL THEN i.email
            WHEN k.customer_id IS NOT NULL THEN k.email END AS email
FROM customers c
LEFT JOIN individual_customers i ON i.customer_id = c.customer_id
LEFT JOIN company_customers k ON k.customer_id = c.customer_id
"""

CUSTOMERS_ALL_SQL = """
SELECT c.customer_id,
       coalesce(CASE WHEN i.customer_id IS NOT NULL THEN i.firstname || ' ' || i.lastname END, k.name) AS customer_name,
       coalesce(i.email, k.email) AS email, c.address, c.city, c.postal_code, k.nip,
       CASE WHEN k.customer_id IS NOT NULL THEN 'company' ELSE 'individual' END AS customer_type
FROM customers c
LEFT JOIN individual_customers i ON i.customer_id = c.customer_id
LEFT JOIN company_customers k ON k.customer_id = c.customer_id
"""
