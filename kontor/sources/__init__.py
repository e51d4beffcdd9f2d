"""Reading and writing: the JSON wire format with quarantine (``codec``), keyed
logs on Kafka or shared storage (``logs``) and versioned tables (``tables``)."""
