"""Build study tables from the warehouse: consent filtering, cohort selection and reshaping."""
