SELECT partner_label FROM tickets EXCEPT SELECT NULL
