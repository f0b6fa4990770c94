"""Schemas for all stored tables and field definitions for the listing feeds."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Property types published by a board (one file per type), in read order.
FEED_TYPES = ("SF", "MF", "CC", "RN", "BU", "LD", "CI", "MH")

# The feed field that identifies a listing.
KEY_FIELD = "LIST_NO"

# Maps canonical document keys to the feed fields they are copied from.
CANONICAL_FIELDS = {
    "ListingKey": "LIST_NO",
    "ListingID": "LIST_NO",
    "ListPrice": "LIST_PRICE",
    "StreetName": "STREET_NAME",
    "City": "TOWN_NUM",
    "PostalCode": "ZIP_CODE",
    "BedroomsTotal": "NO_BEDROOMS",
    "BathroomsTotalInteger": "NO_FULL_BATHS",
    "LivingArea": "SQUARE_FEET",
    "ListingStatus": "STATUS",
}

# Document keys promoted to columns of the listings table. Each column name is the lowercased key.
PROMOTED_KEYS = (
    "ListingID",
    "ListingKey",
    "ListPrice",
    "StreetName",
    "City",
    "StateOrProvince",
    "PostalCode",
    "BedroomsTotal",
    "BathroomsTotalInteger",
    "LivingArea",
    "Latitude",
    "Longitude",
    "ListingStatus",
    "ModificationTimestamp",
)
PROMOTED = {key.lower(): key for key in PROMOTED_KEYS}

_TEXT = StringType()
_LONG = LongType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "feed_files": _build_schema(
        file_id=_LONG,
        landed_at=_TIME,
        file_name=_TEXT,
        feed_type=_TEXT,
        content=BinaryType(),
    ),
    "file_ledger": _build_schema(
        file_name=_TEXT, hash=_TEXT, processed_at=_TIME, file_path=_TEXT
    ),
    "feed_rows": _build_schema(
        row_id=_LONG,
        snapshot_at=_TIME,
        received_at=_TIME,
        file_name=_TEXT,
        list_no=_TEXT,
        property_type=_TEXT,
        status=_TEXT,
        list_price=_TEXT,
        street_number=_TEXT,
        street_name=_TEXT,
        unit_no=_TEXT,
        town_num=_TEXT,
        city=_TEXT,
        zip_code=_TEXT,
        no_bedrooms=_TEXT,
        no_full_baths=_TEXT,
        square_feet=_TEXT,
        list_agent=_TEXT,
        latitude=_TEXT,
        longitude=_TEXT,
        mls_number=_TEXT,
        remarks=_TEXT,
    ),
    "listings": _build_schema(
        id=_LONG,
        listing_key=_TEXT,
        **dict.fromkeys(PROMOTED, _TEXT),
        data=_TEXT,
        updated_at=_TIME
    ),
    "sync_runs": _build_schema(
        run_id=_LONG,
        job=_TEXT,
        started_at=_TIME,
        duration=DoubleType(),
        status=_TEXT,
        error=_TEXT,
    ),
    "crm_contacts": _build_schema(
        id=_LONG,
        first_name=_TEXT,
        last_name=_TEXT,
        full_name=_TEXT,
        primary_personal_email=_TEXT,
        primary_personal_phone=_TEXT,
        mailing_address_line_1=_TEXT,
        mailing_address_line_2=_TEXT,
        mailing_city=_TEXT,
        mailing_state=_TEXT,
        mailing_zip_code=_TEXT,
        health_score=IntegerType(),
        last_contacted_at=_TIME,
        created_at=_TIME,
        updated_at=_TIME,
        custom_tags=_TEXT,
        owner_user_id=_LONG,
        assignee_user_id=_LONG,
        notes=_TEXT,
        lead_source=_TEXT,
        birthday=DateType(),
        spouse_anniversary=DateType(),
        description=_TEXT,
        company_name=_TEXT,
        title=_TEXT,
        stage=_TEXT,
        source=_TEXT,
        other_source=_TEXT,
    ),
    "crm_neighborhoods": _build_schema(
        id=_LONG, name=_TEXT, geojson=_TEXT, share_link=_TEXT, created_at=_TIME
    ),
    "crm_contact_neighborhoods": _build_schema(
        contact_id=_LONG,
        neighborhood_id=_LONG,
        is_primary=BooleanType(),
        created_at=_TIME,
    ),
    "crm_timeline_events": _build_schema(
        id=_LONG,
        contact_id=_LONG,
        event_type=_TEXT,
        title=_TEXT,
        description=_TEXT,
        metadata=_TEXT,
        created_at=_TIME,
    ),
    "crm_tasks": _build_schema(
        id=_LONG,
        contact_id=_LONG,
        title=_TEXT,
        due_at=_TIME,
        notes=_TEXT,
        status=_TEXT,
        priority=_TEXT,
        created_at=_TIME,
    ),
    "crm_notes": _build_schema(id=_LONG, content=_TEXT),
    "api_requests": _build_schema(
        seq=_LONG,
        received_at=_TIME,
        action=_TEXT,
        contact_id=_LONG,
        neighborhood_id=_LONG,
        task_id=_LONG,
        note_id=_LONG,
        body=_TEXT,
    ),
}

# Primary key columns of each table in the application database.
PRIMARY_KEYS = {
    "listings": ["id"],
    "crm_contacts": ["id"],
    "crm_neighborhoods": ["id"],
    "crm_contact_neighborhoods": ["contact_id", "neighborhood_id"],
    "crm_timeline_events": ["id"],
    "crm_tasks": ["id"],
    "crm_notes": ["id"],
}
