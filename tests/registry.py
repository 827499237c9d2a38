"""Query names and the jobs that compute them, for the comparison tests."""

from pyspark.sql import functions as F

from estrela.jobs import pipeline as pl
from estrela.jobs import reports as rp
from estrela.jobs import warehouse_tables as wt



def rounded(df):
    """Floating-point columns to four places, as sums depend on the order of their rows."""
    return df.select(*[F.round(name, 4).alias(name) if kind == "double" else name for name, kind in df.dtypes])


JOBS = {
    "dim_cars": wt.dim_cars,
    "dim_brands": wt.dim_brands,
    "dim_models": wt.dim_models,
    "dim_cities": wt.dim_cities,
    "dim_clients": wt.dim_clients,
    "dim_calendar": wt.dim_calendar,
    "calendar_for_claims": wt.calendar_for_claims,
    "fact_claims": wt.fact_claims,
    "fact_claims_lenient": wt.fact_claims_lenient,
    "claims_keyed": wt.claims_keyed,
    "claims_dropped_count": wt.claims_dropped_count,
    "fact_policies": wt.fact_policies,
    "fact_policies_in_force": wt.fact_policies_in_force,
    "clean_car_text": rp.clean_car_text,
    "clean_client_identity": rp.clean_client_identity,
    "claim_date_attributes": rp.claim_date_attributes,
    "expiry_flag": rp.expiry_flag_rows,
    "enrich_join": rp.enrich_join,
    "bridge_join": rp.bridge_join,
    "surrogate_lookup": rp.surrogate_lookup_cities,
    "require_rows": rp.require_claim_rows,
    "date_check": rp.date_check,
    "claims_by_city_year": rp.claims_by_city_year,
    "claims_by_brand_month": rp.claims_by_brand_month,
    "claims_by_weekday": rp.claims_by_weekday,
    "top_cities_by_claims": rp.top_cities_by_claims,
    "top_cars_by_claims": rp.top_cars_by_claims,
    "claims_by_client": rp.claims_by_client,
    "client_portfolio": rp.client_portfolio,
    "policies_ending_by_month": rp.policies_ending_by_month,
    "expired_policies_by_month_end": rp.expired_policies_by_month_end,
    "holder_changes": rp.holder_changes,
    "policy_exposure_by_year": rp.policy_exposure_by_year,
    "claim_frequency_by_year": rp.claim_frequency_by_year,
    "raw_profile": rp.raw_profile,
    "duplicate_rows": rp.duplicate_rows,
    "conflicting_ids": rp.conflicting_ids,
    "city_spelling_variants": rp.city_spelling_variants,
    "orphan_claims": rp.orphan_claims,
    "cars_without_policy": rp.cars_without_policy,
    "claim_fanout": rp.claim_fanout,
    "claim_cover": rp.claim_cover,
    "car_cover_periods": rp.car_cover_periods,
    "claims_cube": rp.claims_cube,
    "unreported_claims_estimate": lambda spark, folder: rounded(rp.unreported_claims_estimate(spark, folder)),
    "fact_key_orphans": rp.fact_key_orphans,
    "build_warehouse": pl.build_warehouse,
    "publish_table_set": pl.publish_table_set,
    "build_dimensions": pl.build_dimensions,
    "build_facts": pl.build_facts,
    "reload_dimensions": pl.reload_dimensions,
    "export_csv": pl.export_csv,
}
