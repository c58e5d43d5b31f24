"""DuckDB reference SQL used to test the registry extract export."""

_FILL_ARRAY_NULLS = """if(
        list_count(record_fields.{0}) = 0, [],
        list_transform(record_fields.{0}, lambda element: coalesce(element, {1}))
    )"""

EXPORT_RECORD_EXTRACTS = f"""
SELECT base_name || '__'
        || replace(regexp_replace(lower(source_table), '[ -]', '_', 'g'), '+', 'and')
        || strftime(extracted_at, '/dt=%Y-%m-%d') AS folder,
    extracted_at, record_id, record_fields.organization,
    {_FILL_ARRAY_NULLS.format("modes", "''")} AS modes,
    {_FILL_ARRAY_NULLS.format("route_numbers", -1)} AS route_numbers,
    {_FILL_ARRAY_NULLS.format("fare_levels", -1)} AS fare_levels,
    record_fields.contact.desk,
    {_FILL_ARRAY_NULLS.format("contact.languages", "''")} AS languages,
    {_FILL_ARRAY_NULLS.format("contact.extensions", -1)} AS extensions
FROM extract_records
"""
