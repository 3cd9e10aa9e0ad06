"""Schemas of all input tables."""

TRACT_FEATURES = (
    "population",
    "people_per_km2",
    "median_age",
    "median_income",
    "median_rent",
    "household_size",
    "commute_minutes",
    "vehicles_per_home",
    "bars_per_10k",
    "road_km",
    "pct_male",
    "pct_age_18_24",
    "pct_age_65_up",
    "pct_married",
    "pct_college",
    "pct_unemployed",
    "pct_poverty",
    "pct_uninsured",
    "pct_renters",
    "pct_drive_alone",
    "pct_transit",
    "pct_night_shift",
)
TRACT_TARGET = "drunk_driving_pct"

_AREA_STATISTICS = dict.fromkeys((*TRACT_FEATURES, TRACT_TARGET), "double")

SCHEMAS: dict[str, dict[str, str]] = {
    "card_transactions": {
        "txn_id": "bigint",
        "account_number": "bigint",
        "customer_id": "bigint",
        "credit_limit": "double",
        "available_money": "double",
        "transaction_time": "string",
        "transaction_amount": "double",
        "merchant_name": "string",
        "acq_country": "string",
        "merchant_country": "string",
        "pos_entry_mode": "string",
        "pos_condition_code": "string",
        "merchant_category": "string",
        "card_expiry": "string",
        "account_open_date": "string",
        "address_change_date": "string",
        "card_cvv": "bigint",
        "entered_cvv": "bigint",
        "card_last4": "bigint",
        "transaction_type": "string",
        "current_balance": "double",
        "expiry_key_match": "boolean",
        "is_fraud": "boolean",
    },
    "reviews": {
        "review_id": "bigint",
        "reviewer_name": "string",
        "restaurant_name": "string",
        "rating": "double",
        "review_text": "string",
        "review_date": "string",
        "birth_year": "int",
        "marital_status": "string",
        "has_children": "string",
        "weight_lb": "double",
        "height_in": "double",
        "amount_spent": "string",
        "transport_mode": "string",
        "student": "string",
    },
    "restaurants": {
        "restaurant_name": "string",
        "cuisine": "string",
        "latitude": "double",
        "longitude": "double",
        "average_cost": "double",
        "open_after_8pm": "string",
        "brief_description": "string",
    },
    "requests": {
        "request_id": "bigint",
        "reviewer_name": "string",
        "birth_year": "int",
    },
    "word_vectors": {"token": "string", "embedding": "array<float>"},
    "census_tracts": {"tract_id": "bigint", "state_name": "string", **_AREA_STATISTICS},
    "state_stats": {"state_id": "bigint", "state_name": "string", **_AREA_STATISTICS},
    "state_codes": {"state_code": "string", "full_name": "string"},
    "patients": {
        "patient_id": "bigint",
        "pregnancies": "int",
        "glucose": "int",
        "blood_pressure": "int",
        "skin_thickness": "int",
        "insulin": "int",
        "bmi": "double",
        "pedigree_score": "double",
        "age": "int",
        "outcome": "int",
    },
    "image_records": {"record_no": "bigint", "payload": "binary"},
    "image_segments": {"record_no": "bigint", "segment_map": "binary"},
    "model_weights": {
        "tensor_name": "string",
        "shape": "array<int>",
        "weights": "array<float>",
    },
    "training_history": {
        "run_id": "bigint",
        "model_name": "string",
        "epoch_no": "int",
        "train_accuracy": "double",
        "validation_accuracy": "double",
        "train_loss": "double",
        "validation_loss": "double",
    },
}

# Maps export headers to column names where they differ by more than case and punctuation.
HEADER_ALIASES: dict[str, dict[str, str]] = {
    "card_transactions": {
        "transactionDateTime": "transaction_time",
        "merchantCountryCode": "merchant_country",
        "merchantCategoryCode": "merchant_category",
        "currentExpDate": "card_expiry",
        "dateOfLastAddressChange": "address_change_date",
        "cardLast4Digits": "card_last4",
        "expirationDateKeyInMatch": "expiry_key_match",
    },
    "reviews": {
        "Date of Review": "review_date",
        "Average Amount Spent": "amount_spent",
        "Preferred Mode of Transport": "transport_mode",
    },
    "census_tracts": {"DRUNK_DRIVING_PERCENTAGE": TRACT_TARGET},
    "state_stats": {"DRUNK_DRIVING_PERCENTAGE_2": TRACT_TARGET},
    "state_codes": {"code": "state_code", "state": "full_name"},
    "patients": {"DiabetesPedigreeFunction": "pedigree_score"},
}


def ddl(columns: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its schema."""

    def __init__(self, source: str, missing: list[str]):
        super().__init__(f"{source} lacks the needed columns: {', '.join(missing)}")
