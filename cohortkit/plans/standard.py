"""Delivered data in one form: clean medical claims, and drug codes matched however written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.functions.money import charge_or_null
from cohortkit.operators.dedup import latest_versions

CLAIM_LINE = ("vendor_claim_number", "service_number")
DELIVERY = ("vendor_received_date", "vendorfilename")
DIAGNOSES = tuple(f"diagnosis_code_{k}" for k in range(1, 6))
CODES = (*DIAGNOSES, "procedure_code", "vendor_payer_state")
BILLING_ZEROS = (1, 6, 10)   # where billing adds a 0 to a drug code of 10 digits, by its format


def plain_code(code: str) -> Column:
    """A code's ASCII letters and digits in upper case; NULL when nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(code, "[^A-Za-z0-9]", "")), F.lit(""))


def standardize_claims(claims: DataFrame) -> DataFrame:
    """Each claim line as last delivered, with codes in one form, the list of diagnoses made
    from them, and the charge as a number in ``claim_charge`` (NULL where it can't be read).

    Cleaning the result again changes nothing.
    """
    current = latest_versions(claims, CLAIM_LINE, DELIVERY).withColumns({code: plain_code(code) for code in CODES})
    return current.withColumns({"diagnosis_array": F.array_compact(F.array(*DIAGNOSES)),
                                "claim_charge": charge_or_null("total_claim_charge_amount_vendor")})


_PLAIN_SQL = "nullif(upper(regexp_replace({0}, '[^A-Za-z0-9]', '', 'g')), '') AS {0}"
STANDARDIZE_MEDICAL_CLAIMS_SQL = (
    "WITH latest AS (SELECT * FROM medical_claims QUALIFY row_number() OVER (PARTITION BY vendor_claim_number, service_number "
    "ORDER BY vendor_received_date DESC, vendorfilename DESC) = 1),\n"
    f"plain AS (SELECT * REPLACE ({', '.join(map(_PLAIN_SQL.format, CODES))}), trim(total_claim_charge_amount_vendor, ' ') AS charge FROM latest)\n"
    f"SELECT * EXCLUDE (charge) REPLACE (list_filter([{', '.join(DIAGNOSES)}], lambda x: x IS NOT NULL) AS diagnosis_array), "
    r"CASE WHEN regexp_full_match(charge, '\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]{1,2})?') "
    "THEN TRY_CAST(replace(replace(charge, '$', ''), ',', '') AS DECIMAL(38,2)) END AS claim_charge FROM plain"
)


def match_drug_codes(rx: DataFrame, claims: DataFrame, directory: DataFrame) -> DataFrame:
    """Every submitted drug code with the directory's code and brand, whatever form it came in.

    Hyphens and spaces don't count, nor does the 0 that billing adds to ten digits.  A code
    that fits several entries gets none.  ``recovered_lines`` are those whose brand an exact
    match had missed.
    """
    def submitted(lines: DataFrame, source: str, code: str) -> DataFrame:
        return lines.where(F.col(code).isNotNull()).groupBy(F.lit(source).alias("source"), F.col(code).alias("submitted_code")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("ndc_proprietaryname").isNull()).alias("unnamed"))

    codes = submitted(rx, "pharmacy", "national_drug_code").unionAll(submitted(claims, "medical", "vendor_national_drug_code"))
    digits = F.translate("submitted_code", "- ", "")
    shorter = [F.when((F.length(digits) == 11) & (F.substring(digits, k, 1) == "0"), F.concat(F.left(digits, F.lit(k - 1)), F.right(digits, F.lit(11 - k))))
               for k in BILLING_ZEROS]
    forms = codes.withColumn("nationaldrugcode", F.explode(F.array_distinct(F.array_compact(F.array(digits, *shorter)))))
    matched = forms.join(directory.select("nationaldrugcode", "proprietaryname", F.lit(1).alias("known")), "nationaldrugcode", "left").groupBy(
        "source", "submitted_code", "lines", "unnamed").agg(
        F.count("known").cast("int").alias("candidates"), F.min(F.when(F.col("known") == 1, F.struct("nationaldrugcode", "proprietaryname"))).alias("entry"))
    single = F.col("candidates") == 1
    return matched.select(
        "source", "submitted_code", "candidates", F.when(single, F.col("entry.nationaldrugcode")).alias("directory_code"),
        F.when(single, F.col("entry.proprietaryname")).alias("brand"), "lines", F.when(single, F.col("unnamed")).otherwise(0).alias("recovered_lines"))


_WITHOUT_ZERO_SQL = " OR ".join(
    f"(length(digits) = 11 AND digits[{k}] = '0' AND left(digits, {k - 1}) || right(digits, {11 - k}) = nationaldrugcode)" for k in BILLING_ZEROS)
MATCH_DRUG_CODES_SQL = (
    "WITH s AS (SELECT 'pharmacy' AS source, national_drug_code AS submitted_code, ndc_proprietaryname AS named FROM pharmacy_claims "
    "UNION ALL SELECT 'medical', vendor_national_drug_code, ndc_proprietaryname FROM medical_claims),\n"
    "c AS (SELECT source, submitted_code, replace(replace(submitted_code, '-', ''), ' ', '') AS digits, count(*) AS lines, "
    "count(*) - count(named) AS unnamed FROM s WHERE submitted_code IS NOT NULL GROUP BY ALL),\n"
    "m AS (SELECT source, submitted_code, lines, unnamed, count(nationaldrugcode) AS n, min(nationaldrugcode) AS code, min(proprietaryname) AS brand "
    f"FROM c LEFT JOIN ndc_directory ON digits = nationaldrugcode OR {_WITHOUT_ZERO_SQL} GROUP BY ALL)\n"
    "SELECT source, submitted_code, CAST(n AS INTEGER) AS candidates, CASE WHEN n = 1 THEN code END AS directory_code, "
    "CASE WHEN n = 1 THEN brand END AS brand, lines, CASE WHEN n = 1 THEN unnamed ELSE 0 END AS recovered_lines FROM m"
)
