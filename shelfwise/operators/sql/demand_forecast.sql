-- One forecast per product by the chosen method.
SELECT product_id, forecast_@method@ AS forecast FROM forecast_all_methods
