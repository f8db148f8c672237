"""Schemas for the permit office's export and the staging table derived from it."""

EXPORT_TABLE = "permits_raw"
UPDATES_TABLE = "permit_updates"
WORKBOOKS_TABLE = "permit_workbooks"
STAGING_TABLE = "permit_staging"

# The 60 export columns, in order, with their data types in a Parquet export.
EXPORT_COLUMNS = {
    "objectid": "bigint",
    "permit_number": "bigint",
    "permit_stage": "string",
    "type_of_permit": "string",
    "project_address": "string",
    "description_of_work": "string",
    "new_units_permitted": "int",
    "demolished_units_permitted": "int",
    "net_units_permitted": "int",
    "sleeping_rooms_permitted": "int",
    "type_of_dwelling_unit": "string",
    "type_of_dwelling_unit_per_code": "string",
    "condo_parcel_or_plat_y_n": "string",
    "application_date": "string",
    "issued_date": "string",
    "final_date": "string",
    "expiration_date": "string",
    "most_recent_inspection_date": "string",
    "most_recent_inspection_type": "string",
    "year_issued": "int",
    "quarter_issued": "int",
    "year_finaled": "double",
    "quarter_final": "double",
    "quarter_and_year_issued": "string",
    "quarter_and_year_final": "string",
    "zoning_primary_zone": "string",
    "zoning_category": "string",
    "zoning_class": "string",
    "zoning_all_zones": "string",
    "zoning_report_zone": "string",
    "neighborhood": "string",
    "community_reporting_area": "string",
    "community_reporting_area_number": "double",
    "council_district": "double",
    "urban_village_name": "string",
    "urban_village_type": "string",
    "comp_plan_name": "string",
    "comp_plan_type": "string",
    "longitude": "double",
    "latitude": "double",
    "census_block_2010": "double",
    "census_block_group_2010": "double",
    "geoid10": "double",
    "census_block_2020": "double",
    "census_block_group_2020": "double",
    "geoid20": "double",
    "development_site_square_feet": "double",
    "source": "string",
    "parent_construction_permit": "bigint",
    "master_user_permit_number": "string",
    "recordnumber": "string",
    "devsite_id": "string",
    "maf_id": "bigint",
    "villnumb": "int",
    "sort": "int",
    "status_color": "string",
    "xcoord_stateplane": "double",
    "ycoord_stateplane": "double",
    "x": "double",
    "y": "double",
}

# Columns that replace objectid in update records.
UPDATE_COLUMNS = {"update_id": "bigint", "changed_at": "timestamp_ntz"}

# Maps the normalized form of the header "Condo Parcel or Plat (Y/N)" to its export column name.
HEADER_ALIASES = {"condo_parcel_or_plat_ y_n ": "condo_parcel_or_plat_y_n"}

# Maps export column names to the names used in staging and downstream.
COLUMN_RENAMES = {
    "type_of_dwelling_unit": "dwelling_unit_type",
    "type_of_dwelling_unit_per_code": "dwelling_unit_type_code",
    "condo_parcel_or_plat_y_n": "condo_parcel_or_plat",
    "issued_date": "permit_issued_date",
    "final_date": "permit_final_date",
    "expiration_date": "permit_expiration_date",
    "zoning_class": "zoning_classification",
    "zoning_report_zone": "zoning_reported_zone",
    "development_site_square_feet": "development_site_sqft",
}

# The same nine renames, keyed by normalized workbook header.
_HEADERS_BY_COLUMN = {column: header for header, column in HEADER_ALIASES.items()}
HEADER_RENAMES = {
    _HEADERS_BY_COLUMN.get(column, column): new_name
    for column, new_name in COLUMN_RENAMES.items()
}

# Export columns that cleaning converts to timestamps, strings and integers, respectively.
PERMIT_DATES = ("application_date", "issued_date", "final_date")
CENSUS_CODES = (
    "census_block_2010",
    "census_block_group_2010",
    "geoid10",
    "census_block_2020",
    "census_block_group_2020",
    "geoid20",
)
INTEGER_COLUMNS = (
    "quarter_issued",
    "year_finaled",
    "quarter_final",
    "council_district",
)

UNIT_COUNTS = (
    "new_units_permitted",
    "demolished_units_permitted",
    "net_units_permitted",
)

# The 40 staging columns, in the order that downstream consumers expect.
STAGING_COLUMNS = (
    "permit_number",
    "permit_stage",
    "type_of_permit",
    "project_address",
    "neighborhood",
    "community_reporting_area",
    "community_reporting_area_number",
    "council_district",
    "urban_village_name",
    "urban_village_type",
    "comp_plan_name",
    "comp_plan_type",
    "longitude",
    "latitude",
    "zoning_primary_zone",
    "zoning_category",
    "zoning_classification",
    "zoning_all_zones",
    "zoning_reported_zone",
    "new_units_permitted",
    "demolished_units_permitted",
    "net_units_permitted",
    "sleeping_rooms_permitted",
    "dwelling_unit_type",
    "dwelling_unit_type_code",
    "condo_parcel_or_plat",
    "unit_mismatch",
    "application_date",
    "permit_issued_date",
    "permit_final_date",
    "quarter_issued",
    "quarter_final",
    "census_block_2010",
    "census_block_group_2010",
    "geoid10",
    "census_block_2020",
    "census_block_group_2020",
    "geoid20",
    "source",
    "development_site_sqft",
)

_CLEANED_TYPES = {
    **EXPORT_COLUMNS,
    **dict.fromkeys(PERMIT_DATES, "timestamp_ntz"),
    **dict.fromkeys(CENSUS_CODES, "string"),
    **dict.fromkeys(INTEGER_COLUMNS, "bigint"),
    "unit_mismatch": "boolean",
}
_STAGED_TYPES = {
    COLUMN_RENAMES.get(name, name): dtype for name, dtype in _CLEANED_TYPES.items()
}
STAGING_SCHEMA = ", ".join(f"{name} {_STAGED_TYPES[name]}" for name in STAGING_COLUMNS)
