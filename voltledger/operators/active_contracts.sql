-- Contracts whose status is exactly 'active'.
SELECT id, client_id, tariff_id, cups, start_date, end_date, status FROM contracts WHERE status = 'active'
