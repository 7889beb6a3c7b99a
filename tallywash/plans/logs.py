"""Change data capture (CDC) specs for the employee change log and the order feed."""

from tallywash.operators.changes import ChangeLogSpec

EMPLOYEE_LOG = ChangeLogSpec(
    key="emp_id", time="changed_at", sequence="change_id", removal="delete"
)
ORDER_LOG = ChangeLogSpec(
    key="order_id", time="event_time", sequence="message_id", removal="cancel"
)
