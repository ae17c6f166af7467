SELECT r2 FROM {{trend_fit}}
