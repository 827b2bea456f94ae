"""Price models: feature selection, fitted imputation, regressor presets, training,
cross-validation, scoring and explanation."""
