"""Data quality: check types, the warehouse's check suite, and the reports built from it."""
