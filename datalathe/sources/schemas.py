"""DDL schemas for all input tables."""

SCHEMAS = {
    "demand_history": "sale_date date, store bigint, item bigint, sales bigint, loaded_at timestamp_ntz",
    "demand_requests": "id bigint, sale_date date, store bigint, item bigint",
    "vehicle_deliveries": (
        "line_no bigint, report_date string, dealer string, territory string, model string, units_sold string, "
        "production_units string, avg_price_usd string, battery_kwh string, range_km string, source_type string, "
        "trim_code string"
    ),
    "country_indicators": (
        "country string, child_mort double, exports double, health double, imports double, income bigint, "
        "inflation double, life_expec double, total_fer double, gdpp bigint"
    ),
    "employees": (
        "employee_id bigint, name string, department string, salary double, age double, years_exp bigint, "
        "performance double"
    ),
    "image_samples": (
        "image_id bigint, subset string, height int, width int, channels int, label int, pixels array<smallint>"
    ),
    "network_weights": "layer int, unit int, bias double, weights array<double>",
    "prediction_log": "prediction_id bigint, model string, scored_at timestamp_ntz, label int, probs array<double>",
    "training_curves": "run_id bigint, model string, epoch int, loss double, val_loss double, val_accuracy double",
    "corpus_lines": "line_no bigint, text string",
    "qa_passages": "qa_id bigint, title string, context string, question string",
    "agent_requests": "request_id bigint, session_id bigint, received_at timestamp_ntz, query_text string",
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}
# Tables whose text columns often contain line breaks.
MULTILINE_TABLES = ("qa_passages", "documents")
