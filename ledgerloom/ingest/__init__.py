"""JSON record serialization: lenient decoding into typed tables, and compact encoding."""
