"""Declared schemas of the input tables.

Columns are bound by name and cast to these types when a table is loaded, so
a file with columns in another order, or with a narrower physical type, still
loads the same way.  A missing column fails the load.
"""

from __future__ import annotations

from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "suppliers": (
        "supplier_id bigint, company_name string, jurisdiction_code string, company_number string, "
        "payment_terms string, currency_code string, capacity_tpy int, created_at date, updated_at date, "
        "reach_compliant boolean, conflict_minerals boolean, material_codes array<string>, "
        "weld_spec struct<wps_id:bigint,impact_test_temp_c:int,certified:boolean,spec_doc_ref:string,"
        "assessed_at:date>"),
    "materials": ("material_id bigint, material_code string, description string, part_code string, "
                  "vendor_list string"),
    "pipe_dims": "nps string, od_mm double, sch40_thk_mm double, sch80_thk_mm double",
    "bom_lines": ("bom_line_id bigint, material_code string, nps string, schedule string, spec_code string, "
                  "quantity int, test_temp_c int"),
    "po_headers": ("po_number string, supplier_id bigint, po_date date, vendor_ref string, "
                   "currency_code string, payment_terms string"),
    "po_lines": ("po_number string, line_number bigint, material_id string, quantity_order int, uom string, "
                 "delivery_date date, unit_price decimal(18,2), line_total decimal(18,2)"),
    "shipments": ("shipment_id string, po_number string, shipped_date date, arrival_date date, "
                  "carrier string, tracking_no string, status string, recorded_at timestamp"),
    "inspections": ("inspection_id string, shipment_id string, inspection_date date, pass_fail boolean, "
                    "notes string"),
    "projects": ("project_code string, project_name string, location string, client string, "
                 "engineering_lead string, budget_holder string, expected_completion date, "
                 "scope_area array<string>, working_language string, incoterms string, payment_terms string, "
                 "certifications_needed array<string>, nda_status string"),
    "item_lines": ("line_id bigint, list_kind string, project_code string, item_name string, "
                   "specification string, quantity int, unit_of_measure string, delivery_date date, "
                   "drawing_ref string"),
    "vendor_profiles": ("vendor_seq bigint, vendor_name string, region string, contact_name string, "
                        "contact_email string, certifications string, expertise string, "
                        "avg_lead_time_days int, history string"),
    "bom_sheets": ("source_file string, row_no int, item_id string, description string, quantity int, "
                   "unit_of_measure string, specification string, material_category string, "
                   "drawing_reference string, required_delivery_date date, supplier string"),
    "unit_weights": "material_code string, uom string, kg_per_unit double",
    "drawing_files": "path string, size_bytes bigint, modified_at timestamp",
}


def schema_of(name: str) -> T.StructType:
    """The declared StructType of table ``name``."""
    return T.StructType.fromDDL(SCHEMAS[name])


def columns_of(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]
