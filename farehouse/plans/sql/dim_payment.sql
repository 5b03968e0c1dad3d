-- The payment codes of the trip records and their display names.
from (
    values (0, 'Flex fare'), (1, 'Credit card'), (2, 'Cash'), (3, 'No charge'), (4, 'Dispute'),
        (5, 'Unknown'), (6, 'Voided trip')
) as payments (payment_type_id, payment_type_name)
