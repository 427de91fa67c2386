-- The active prices in the marketplace's sales organisation.
SELECT matnr, kbetr FROM master_records WHERE src = 'price' AND vkorg = '1108' AND status = 'A'
