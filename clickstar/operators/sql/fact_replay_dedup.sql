-- Distinct stored fact rows, all eleven columns compared.
SELECT DISTINCT * FROM warehouse_views
