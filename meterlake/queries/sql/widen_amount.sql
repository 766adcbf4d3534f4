SELECT total_amount, total_amount::DOUBLE AS widened FROM audit
