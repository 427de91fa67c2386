-- The characteristics that hold a counter instead of a value.
SELECT unnest(['LININGLEVEL', 'PRICEPOINT', 'TICKET', 'TREATMENT', 'COVERAGE_CH', 'STRUCTURE_CH',
               'GRAPHIC_CH']) AS attribute_name
