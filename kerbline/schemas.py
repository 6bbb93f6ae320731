"""Explicit schemas for the input tables.

Column order matters because CSV fields are mapped by position. Every column is nullable, and no
key is assumed to be unique.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
DATE = DateType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The columns of the four business extracts, in file order.
RENTALS = _build_schema(
    rental_id=TEXT,
    user_id=TEXT,
    vehicle_id=TEXT,
    rental_start_time=TEXT,
    rental_end_time=TEXT,
    pickup_location=INT,
    dropoff_location=INT,
    total_amount=DoubleType(),
)
LOCATIONS = _build_schema(
    location_id=TEXT,
    location_name=TEXT,
    address=TEXT,
    city=TEXT,
    state=TEXT,
    zip_code=TEXT,
    latitude=FloatType(),
    longitude=FloatType(),
)
VEHICLES = _build_schema(
    active=INT,
    vehicle_license_number=INT,
    registration_name=TEXT,
    license_type=TEXT,
    expiration_date=TEXT,
    permit_license_number=TEXT,
    certification_date=TEXT,
    vehicle_year=INT,
    base_telephone_number=TEXT,
    base_address=TEXT,
    vehicle_id=TEXT,
    last_update_timestamp=TEXT,
    brand=TEXT,
    vehicle_type=TEXT,
)
USERS = _build_schema(
    user_id=TEXT,
    first_name=TEXT,
    last_name=TEXT,
    email=TEXT,
    phone_number=TEXT,
    driver_license_number=TEXT,
    driver_license_expiry=DATE,
    creation_date=DATE,
    is_active=INT,
)

RENTAL_UPDATES = StructType(
    [
        *_build_schema(
            update_id=LongType(), received_at=TimestampType(), change_type=TEXT
        ),
        *RENTALS,
    ]
)
RENTAL_AUDITS = StructType(
    [*_build_schema(audit_id=LongType()), *RENTALS, *_build_schema(finding=TEXT)]
)
LANDING_LINES = _build_schema(file_path=TEXT, line_no=LongType(), line_text=TEXT)

EXTRACTS = {
    "rental_transactions": RENTALS,
    "locations": LOCATIONS,
    "vehicles": VEHICLES,
    "users": USERS,
}
TABLES = {
    **EXTRACTS,
    "rental_updates": RENTAL_UPDATES,
    "vehicle_updates": VEHICLES,
    "rental_audits": RENTAL_AUDITS,
    "landing_lines": LANDING_LINES,
}
