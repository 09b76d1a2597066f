-- The members of the five code lists.
SELECT *
FROM (
    VALUES
        ('sex', 'M', 'MASCULINO'),
        ('sex', 'F', 'FEMENINO'),
        ('sex', 'X', 'EMPRESA'),
        ('status', 'A', 'EMPLEADO FIJO'),
        ('status', 'C', 'EMPLEADO CONTRATADO'),
        ('status', 'P', 'PENSIONISTA'),
        ('channel', '01', 'AGENCIAS'),
        ('channel', '02', 'DIGITAL'),
        ('channel', '03', 'TELEMARKETING'),
        ('age_band', '1', '1. SIN EDAD'),
        ('age_band', '2', '2. HASTA 25 AÑOS'),
        ('age_band', '3', '3. DE 25 A 30 AÑOS'),
        ('age_band', '4', '4. DE 30 A 35 AÑOS'),
        ('age_band', '5', '5. DE 35 A 40 AÑOS'),
        ('age_band', '6', '6. DE 40 A 45 AÑOS'),
        ('age_band', '7', '7. DE 45 A 50 AÑOS'),
        ('age_band', '8', '8. DE 50 A 55 AÑOS'),
        ('age_band', '9', '9. DE 55 A 60 AÑOS'),
        ('age_band', '10', '10. DE 60 A 65 AÑOS'),
        ('age_band', '11', '11. MÁS DE 65 AÑOS'),
        ('income_band', '1', '1. SIN INGRESO'),
        ('income_band', '2', '2. HASTA 1000 SOLES'),
        ('income_band', '3', '3. DE 1000 A 2500 SOLES'),
        ('income_band', '4', '4. DE 2500 A 3500 SOLES'),
        ('income_band', '5', '5. DE 3500 A 7000 SOLES'),
        ('income_band', '6', '6. DE 7000 A 10000 SOLES'),
        ('income_band', '7', '7. DE 10,000 A MÁS')
) members (dimension_name, code, label)
