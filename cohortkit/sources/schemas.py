"""Declared schemas of the claims tables."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D = T.StringType(), T.DateType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The vendor's declared layout of a medical claim service line (19 columns).
VENDOR_MEDICAL = _struct([
    ("service_from_date", _D), ("service_number", _S), ("service_to_date", _D),
    ("statement_from_date", _D), ("statement_to_date", _D),
    ("total_claim_charge_amount_vendor", _S), ("units_of_service", T.DecimalType(38, 2)),
    ("vendor_claim_number", _S), ("vendor_national_drug_code", _S),
    ("vendor_payer_id", _S), ("vendor_payer_name", _S), ("vendor_payer_state", _S),
    ("vendor_received_date", _D), ("vendor_type_coverage", _S), ("vendorcompany", _S),
    ("vendorfilemonth", _S), ("vendorfilename", _S), ("vendorname", _S), ("patient_id", _S),
])

# Columns carried beyond the vendor layout: codes, the code list and drug lookups.
MEDICAL_EXTRA = _struct([
    ("diagnosis_code_1", _S), ("diagnosis_code_2", _S), ("diagnosis_code_3", _S),
    ("diagnosis_code_4", _S), ("diagnosis_code_5", _S),
    ("diagnosis_array", T.ArrayType(_S, True)),
    ("procedure_code", _S), ("national_drug_code", _S), ("ndc_druginformation", _S),
    ("ndc_proprietaryname", _S),
])

MEDICAL_CLAIMS = T.StructType(VENDOR_MEDICAL.fields + MEDICAL_EXTRA.fields)

PHARMACY_CLAIMS = _struct([
    ("claim_id", T.LongType()), ("original_claim_id", T.LongType()), ("claim_status", _S),
    ("patient_id", _S), ("date_of_service", _D), ("fill_number", T.IntegerType()),
    ("national_drug_code", _S), ("ndc_nationaldrugcode", _S), ("ndc_proprietaryname", _S),
    ("diagnosis_code", _S), ("days_supply", T.IntegerType()),
    ("quantity_dispensed", T.DecimalType(12, 3)), ("pharmacy_id", _S),
    ("prescriber_ref", _S), ("payer_id", _S), ("adjudicated_at", T.TimestampType()),
])

NDC_DIRECTORY = _struct([
    ("nationaldrugcode", _S), ("proprietaryname", _S), ("nonproprietaryname", _S),
    ("labelername", _S), ("dosageformname", _S), ("routename", _S), ("strength", _S),
    ("startmarketingdate", _D), ("endmarketingdate", _D),
])

PATIENT_LIST = _struct([("patient_id", _S), ("list_name", _S), ("added_on", _D)])

PROGRESSION = _struct([
    ("patient_id", _S), ("first_diagnosis_date", _D), ("secondary_diagnosis_date", _D),
    ("month_difference", T.DecimalType(38, 2)),
])

MEDICAL_COLUMNS = tuple(f.name for f in MEDICAL_CLAIMS.fields)
PHARMACY_COLUMNS = tuple(f.name for f in PHARMACY_CLAIMS.fields)
