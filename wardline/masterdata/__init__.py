"""Graph-structured master data: patient numbers linked by pseudonyms, and the concept hierarchy."""
