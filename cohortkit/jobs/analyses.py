"""Read-only analysis jobs over the claims tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.codes import COHORT_EARLY, PHARMACY_NDC
from cohortkit.operators.cohort import first_date_lines, flagged_cohort, patient_summary, select_cohort
from cohortkit.operators.therapy import therapy_fills
from cohortkit.plans import (
    charges, cohorts, completion, estimates, follow_up, hazards, paths, population, progression, quality, regimens, reports, review_lists,
    standard, therapy,
)
from cohortkit.sources import claims as src


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_cohort(src.medical_claims(spark, data_dir))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return patient_summary(_cohort(spark, data_dir))


def _intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.progression_table(_cohort(spark, data_dir))


def _fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy_fills(src.pharmacy_claims(spark, data_dir))


# Cohorts --------------------------------------------------------------------------


def cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with a funnel-cohort primary diagnosis."""
    return cohorts.cohort_size(src.medical_claims(spark, data_dir))


def cohort_size_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients with an exploratory-cohort primary diagnosis."""
    return cohorts.cohort_size(src.medical_claims(spark, data_dir), COHORT_EARLY)


def cohort_patient_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """All claim lines of patients with at least one cohort line."""
    return cohorts.cohort_patient_claims(src.medical_claims(spark, data_dir))


def claims_by_drug_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort lines naming VITRAKVI as drug information."""
    return cohorts.claims_by_drug_name(_cohort(spark, data_dir))


def drug_code_patient_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient of each line carrying a targeted-drug code."""
    return cohorts.drug_code_patient_lines(src.medical_claims(spark, data_dir))


def metastatic_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cohort patients with a metastatic line."""
    return cohorts.metastatic_patients(_cohort(spark, data_dir))


def flagged_patient_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients with a metastatic flag in the flagged cohort."""
    return cohorts.flagged_patient_count(flagged_cohort(src.medical_claims(spark, data_dir)))


def metastatic_excluding_late_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metastatic patients less those first diagnosed after 2018-07-01."""
    return cohorts.metastatic_excluding_late_onset(_cohort(spark, data_dir))


def patient_diagnosis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diagnosis codes and drug brand of each cohort line of the smallest cohort patient id."""
    cohort = _cohort(spark, data_dir)
    return cohorts.patient_diagnosis_history(cohort, cohorts.sample_patient(cohort))


def patient_missing_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-date cohort lines without a procedure code, for one patient who has some."""
    cohort = _cohort(spark, data_dir)
    return cohorts.patient_missing_procedure(cohort, cohorts.missing_procedure_patient(cohort))


def first_service_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines flagged on their patient's first visit date."""
    return cohorts.first_service_flag(src.medical_claims(spark, data_dir))


# Reports --------------------------------------------------------------------------


def patients_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patients_per_year(_cohort(spark, data_dir))


def new_patients_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_patients_per_year(_cohort(spark, data_dir))


def monthly_new_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_new_patients(_cohort(spark, data_dir))


def new_patients_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.new_patients_by_diagnosis(_cohort(spark, data_dir))


def procedure_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.procedure_ranking(first_date_lines(_cohort(spark, data_dir)))


def procedures_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.procedures_by_year(first_date_lines(_cohort(spark, data_dir)))


def first_day_claim_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.first_day_claim_counts(first_date_lines(_cohort(spark, data_dir)))


def secondary_diagnosis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.secondary_diagnosis_profile(_cohort(spark, data_dir))


def metastatic_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.metastatic_code_profile(_cohort(spark, data_dir))


def diagnosis_code_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diagnosis_code_prevalence(_cohort(spark, data_dir))


def diagnosis_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diagnosis_pair_counts(src.medical_claims(spark, data_dir))


def metastatic_site_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients and lines per metastatic site group (lymph nodes, lung, liver, brain, bone, other)."""
    return reports.metastatic_site_profile(_cohort(spark, data_dir))


def metastatic_site_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per order in which metastatic site groups first appear."""
    return reports.metastatic_site_sequence(_cohort(spark, data_dir))


def metastatic_site_sequence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients per site order, by year of their first metastatic line."""
    return reports.metastatic_site_sequence_by_year(_cohort(spark, data_dir))


def payer_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients whose main coverage type changes from one calendar year to the next."""
    return reports.payer_switches(_cohort(spark, data_dir))


def late_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """New patients per year as known at the end of 2020 against all deliveries."""
    return reports.late_delivery_impact(_cohort(spark, data_dir))


def payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payer_mix(_cohort(spark, data_dir))


def patients_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.patients_by_state(_cohort(spark, data_dir))


def units_by_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.units_by_procedure(_cohort(spark, data_dir))


def yoy_patient_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yoy_patient_growth(reports.patients_per_year(_cohort(spark, data_dir)))


# Progression ----------------------------------------------------------------------


def progression_over_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.progression_over_months(_intervals(spark, data_dir))


def metastatic_at_first_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.metastatic_at_first_diagnosis(_summary(spark, data_dir))


def patient_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.patient_funnel(_summary(spark, data_dir))


def funnel_by_first_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.funnel_by_first_year(_summary(spark, data_dir))


def funnel_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel per coverage type on the first diagnosis date."""
    return progression.funnel_by_coverage(_cohort(spark, data_dir))


def month_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.month_gap_distribution(_intervals(spark, data_dir))


def progression_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.progression_gap_quantiles(_intervals(spark, data_dir))


def progression_over_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.progression_over_days(_cohort(spark, data_dir))


def unlisted_metastatic_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.unlisted_metastatic_patients(_summary(spark, data_dir), src.patient_list(spark, data_dir))


def time_to_metastasis_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.time_to_metastasis_curve(_summary(spark, data_dir))


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return progression.care_episodes(_cohort(spark, data_dir))


# Therapy --------------------------------------------------------------------------


def pharmacy_claims_by_ndc(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.pharmacy_claims_by_code(src.pharmacy_claims(spark, data_dir), PHARMACY_NDC, "national_drug_code")


def pharmacy_claims_by_directory_ndc(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.pharmacy_claims_by_code(src.pharmacy_claims(spark, data_dir), PHARMACY_NDC, "ndc_nationaldrugcode")


def pharmacy_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.pharmacy_flag_counts_by_patient(src.pharmacy_claims(spark, data_dir), _cohort(spark, data_dir))


def treated_metastatic_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.treated_metastatic_patients(_cohort(spark, data_dir), src.pharmacy_claims(spark, data_dir))


def treated_after_metastasis(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.treated_after_metastasis(therapy.metastatic_onset(_cohort(spark, data_dir)), _fills(spark, data_dir))


def time_to_therapy_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients by completed months from metastatic onset to first targeted therapy."""
    onset = therapy.metastatic_onset(_cohort(spark, data_dir))
    return therapy.time_to_therapy_distribution(therapy.treated_after_metastasis(onset, _fills(spark, data_dir)))


def therapy_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients still supplied with their first targeted therapy 90, 180 and 365 days on."""
    return therapy.therapy_persistence(_fills(spark, data_dir))


def therapy_uptake_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.therapy_uptake_by_year(therapy.metastatic_onset(_cohort(spark, data_dir)), _fills(spark, data_dir))


def patients_per_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.patients_per_therapy(_fills(spark, data_dir), _cohort(spark, data_dir))


def therapy_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.therapy_sequence(_fills(spark, data_dir))


def therapy_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.therapy_switches(therapy.therapy_sequence(_fills(spark, data_dir)))


def therapy_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.therapy_duration(_fills(spark, data_dir))


def enrich_pharmacy_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.enrich_pharmacy_claims(src.pharmacy_claims(spark, data_dir), src.ndc_directory(spark, data_dir))


def net_paid_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.net_paid_fills(src.pharmacy_claims(spark, data_dir))


def patient_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    return therapy.patient_journey(_summary(spark, data_dir), _fills(spark, data_dir))


# Quality --------------------------------------------------------------------------


def claims_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.claims_quality_report(src.medical_claims(spark, data_dir))


def pharmacy_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.pharmacy_quality_report(src.pharmacy_claims(spark, data_dir))


def distinct_claim_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_claim_lines(src.medical_claims(spark, data_dir))


def latest_claim_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_claim_versions(src.medical_claims(spark, data_dir))


def suspect_patient_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.suspect_patient_tokens(src.medical_claims(spark, data_dir))


def code_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.code_variant_audit(src.medical_claims(spark, data_dir))


def claim_restatement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim lines delivered again per file month, and how many changed their charge."""
    return quality.claim_restatement_audit(src.medical_claims(spark, data_dir))


def claim_charge_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.claim_charge_totals(src.medical_claims(spark, data_dir))


def review_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.review_list_audit(src.patient_list(spark, data_dir), src.medical_claims(spark, data_dir))


def match_drug_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted drug codes matched to the directory in any form, and the lines this names."""
    return standard.match_drug_codes(src.pharmacy_claims(spark, data_dir), src.medical_claims(spark, data_dir), src.ndc_directory(spark, data_dir))


# Estimates ------------------------------------------------------------------------


def approx_cohort_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_cohort_size(_cohort(spark, data_dir))


def approx_patients_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_patients_per_year(_cohort(spark, data_dir))


def approx_procedure_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_procedure_patients(first_date_lines(_cohort(spark, data_dir)))


def approx_progression_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimates.approx_progression_gap_quantiles(_intervals(spark, data_dir))


def estimated_final_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort claims per service month as known at the end of 2020, as expected and as delivered."""
    return completion.estimated_final_claims(_cohort(spark, data_dir))


# Follow-up ------------------------------------------------------------------------


def therapy_days_covered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of days with supply in the first year of each patient's targeted therapies."""
    return follow_up.therapy_days_covered(_fills(spark, data_dir))


def prescriber_therapy_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients started on each targeted therapy, per prescriber."""
    return follow_up.prescriber_therapy_starts(_fills(spark, data_dir))


def untreated_metastatic_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metastatic patients who never filled a targeted therapy, per year of onset and state."""
    return follow_up.untreated_metastatic_patients(_cohort(spark, data_dir), _fills(spark, data_dir))


def new_patients_with_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """First diagnoses, and whether six months of enrollment before them confirm them as new."""
    return follow_up.new_patients_with_lookback(_cohort(spark, data_dir), src.enrollment_periods(spark, data_dir))


def patient_timeline(spark: SparkSession, data_dir: str, patient_ids: list[str] | None = None) -> DataFrame:
    """All medical and pharmacy claims of the given patients, by default those listed for
    chart abstraction."""
    if patient_ids is None:
        chosen = src.patient_list(spark, data_dir).where("list_name = 'chart_abstraction'")
    else:
        chosen = spark.createDataFrame([(p,) for p in patient_ids], "patient_id string")
    return follow_up.patient_timeline(src.medical_claims(spark, data_dir), src.pharmacy_claims(spark, data_dir), chosen)


def lines_of_therapy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's regimens of targeted drugs in order, filled or billed on medical claims."""
    return regimens.lines_of_therapy(regimens.treatments(_fills(spark, data_dir), src.medical_claims(spark, data_dir)))


def charges_around_metastasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charges per patient in the year before and the year after metastatic onset."""
    return charges.charges_around_metastasis(src.medical_claims(spark, data_dir), _cohort(spark, data_dir))


def frequent_paths_to_metastasis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of procedures that many patients go through in the year before metastatic onset."""
    return paths.frequent_paths(src.medical_claims(spark, data_dir), _cohort(spark, data_dir))


# Population -----------------------------------------------------------------------


def age_sex_adjusted_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """New patients per 100,000 enrolled person-years, crude and adjusted for age and sex."""
    return population.age_sex_adjusted_incidence(
        _cohort(spark, data_dir), src.patient_demographics(spark, data_dir), src.enrollment_periods(spark, data_dir))


def progression_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios of metastasis within two years by age, sex and recorded history."""
    return population.progression_risk_factors(_cohort(spark, data_dir), src.patient_demographics(spark, data_dir))


def therapy_switch_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon patients switch away from each first therapy, allowing for age and sex."""
    return hazards.therapy_switch_hazards(_fills(spark, data_dir), src.patient_demographics(spark, data_dir))


def matched_comparison_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metastatic patients, each with a non-metastatic one of equal sex, age and start."""
    return population.matched_comparison_patients(_cohort(spark, data_dir), src.patient_demographics(spark, data_dir))


def list_membership_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of each review list by month, who joined and left, and stray removals."""
    return review_lists.list_membership_history(src.patient_list(spark, data_dir), src.patient_list_removals(spark, data_dir))
