"""DataFrame -> DataFrame operators: parsing, route lookup, labelling, metrics, status, audits, journeys, gold."""
