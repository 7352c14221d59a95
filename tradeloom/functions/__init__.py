"""Column expressions: reproducible hash draws, data generators and UTC time helpers."""
